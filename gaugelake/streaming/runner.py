"""Run multiple streaming queries as a single job."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.session import PARTITIONED_WRITE_CONF, session_defaults
from gaugelake.streaming.progress import format_progress

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

_POLL_SECONDS = 0.02

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger and termination settings for a streaming job.

    By default a batch is triggered every ``trigger_interval`` until ``stop`` is set. With
    ``drain``, the job processes all available input (``availableNow``) and then terminates.
    """

    trigger_interval: str = DEFAULT_TRIGGER_INTERVAL
    drain: bool = False
    stop: threading.Event = field(default_factory=threading.Event)
    log_seconds: float = 30.0

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True}
            if self.drain
            else {"processingTime": self.trigger_interval}
        )


def run_queries(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    schedule: Schedule,
    on_end: Callable[[StreamingQuery], None] | None = None,
) -> list[StreamingQuery]:
    """Start the queries, log their progress, and return them once all have terminated.

    If one query fails or is stopped, the others are stopped too, and any failure is re-raised.
    ``on_end`` is called with each query after it stops, regardless of the cause.
    """
    queries = []
    with ExitStack() as exit_stack:
        # Each query captures the session configuration when it starts.
        with session_defaults(spark, PARTITIONED_WRITE_CONF):
            for writer in writers:
                queries.append(writer.trigger(**schedule.trigger()).start())
                if on_end:
                    exit_stack.callback(on_end, queries[-1])
                exit_stack.callback(queries[-1].stop)
        last_log_time = time.monotonic()
        while _should_continue(queries, schedule.drain) and not schedule.stop.wait(
            _POLL_SECONDS
        ):
            if time.monotonic() - last_log_time >= schedule.log_seconds:
                last_log_time = time.monotonic()
                _log_progress(queries)
        failures = [failure for query in queries if (failure := query.exception())]
    _log_progress(queries)
    if failures:
        raise failures[0]
    return queries


def _should_continue(queries: Sequence[StreamingQuery], drain: bool) -> bool:
    terminated = [query for query in queries if not query.isActive]
    if not drain:
        return not terminated
    return len(terminated) < len(queries) and not any(
        query.exception() for query in terminated
    )


def _log_progress(queries: Sequence[StreamingQuery]) -> None:
    if log.isEnabledFor(logging.INFO):
        for query in queries:
            log.info(format_progress(query))
