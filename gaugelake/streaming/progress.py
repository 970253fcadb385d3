"""Streaming query progress, reported as log lines and as a table with one row per batch."""

import math
import threading
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from gaugelake.sources.folder_table import WRITTEN, PartitionedTable
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.stream_logs import Checkpoint, FileLog
from gaugelake.sources.tables import empty_table
from gaugelake.sources.topic import Topic

# Monitoring tools match on these log formats.
BATCH_LOG_FORMAT = "[%s] batch=%s rows=%s input/s=%.2f duration_ms=%s"
WAITING_LOG_FORMAT = "[%s] %s"
NO_STATUS = "waiting for first batch"
NO_DURATION = "n/a"

_PROGRESS_SCHEMA = (
    "query_name string, query_id string, run_id string, batch_id long, started_at timestamp, "
    "input_rows long, written_rows long, input_rows_per_second double, "
    "processed_rows_per_second double, duration_ms long"
)


def format_progress(query: StreamingQuery) -> str:
    """Format a log line with the query's latest progress, or its status if no batch has run."""
    report = query.lastProgress
    if report is None:
        return WAITING_LOG_FORMAT % (query.name, query.status.get("message", NO_STATUS))
    duration_ms = report.durationMs.get("triggerExecution", NO_DURATION)
    input_rate = _rate(report.inputRowsPerSecond)
    return BATCH_LOG_FORMAT % (
        query.name,
        report.batchId,
        report.numInputRows or 0,
        input_rate,
        duration_ms,
    )


class ProgressTable(StreamingQueryListener):
    """A listener that writes one JSON record per batch of the named queries, as each is reported.

    Files are keyed by query ID and batch ID, so duplicate reports for a batch are written once.
    """

    def __init__(
        self, spark: SparkSession, path: str, query_names: Collection[str] = ()
    ):
        self._root = HadoopPath(spark, path)
        self._query_names = set(query_names)
        self._unsaved: list[StreamingQueryProgress] = []
        self._lock = threading.Lock()

    def read(self) -> DataFrame:
        """Return the progress records of all runs."""
        spark = self._root.spark
        if not self._root.exists():
            return empty_table(spark, StructType.fromDDL(_PROGRESS_SCHEMA))
        return spark.read.schema(_PROGRESS_SCHEMA).json(
            self._root.uri, recursiveFileLookup=True
        )

    def totals(self) -> DataFrame:
        """Return total input rows, written rows, batch count and duration per query."""
        query_names_df = self._root.spark.range(1).select(
            F.explode(F.lit(sorted(self._query_names)).cast("array<string>")).alias(
                "query_name"
            )
        )
        records = self.read().unionByName(query_names_df, allowMissingColumns=True)
        query_totals = records.groupBy("query_name").agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("written_rows").alias("written_rows"),
            F.count("batch_id").alias("batch_count"),
            F.sum("duration_ms").alias("duration_ms"),
        )
        return query_totals.fillna(0)

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Register this listener to record completed batches until the context exits."""
        streams = self._root.spark.streams
        streams.addListener(self)
        try:
            yield
        finally:
            streams.removeListener(self)

    def record(self, reports: Iterable[StreamingQueryProgress]) -> None:
        """Write progress reports. Failed writes are retried on the next call."""
        with self._lock:
            self._unsaved += [
                report
                for report in reports
                if report.name in self._query_names and "addBatch" in report.durationMs
            ]
            while self._unsaved:
                self._save(self._unsaved[-1])
                self._unsaved.pop()

    def record_recent(self, query: StreamingQuery) -> None:
        """Write the reports retained in ``query.recentProgress``."""
        self.record(query.recentProgress)

    def fill_gaps(
        self,
        query_name: str,
        checkpoint: Checkpoint,
        topic: Topic,
        output: PartitionedTable,
    ) -> None:
        """Backfill records for batches that were committed but not reported before a crash.

        Records are rebuilt from the checkpoint and sink logs, and have no ``run_id`` or input rate.
        """
        committed_ids = checkpoint.committed_batches()
        query_id = checkpoint.query_id() if committed_ids else ""
        for batch_id in committed_ids:
            file = self._file(query_id, batch_id)
            is_start_offset_purged = 0 < batch_id == committed_ids[0]
            if is_start_offset_purged or file.exists():
                continue
            start_ms, end_ms = checkpoint.times_ms(batch_id)
            input_rows = topic.batch_size(checkpoint, batch_id)
            duration_ms = max(1, end_ms - start_ms)
            written_rows = FileLog(output.root / "_spark_metadata").row_count(
                batch_id - 1, batch_id
            )
            file.write_json(
                {
                    "query_name": query_name,
                    "query_id": query_id,
                    "batch_id": batch_id,
                    "started_at": datetime.fromtimestamp(
                        start_ms / 1000, timezone.utc
                    ).isoformat(),
                    "input_rows": input_rows,
                    "written_rows": written_rows,
                    "processed_rows_per_second": 1000 * input_rows / duration_ms,
                    "duration_ms": duration_ms,
                }
            )

    def onQueryStarted(self, event) -> None:
        """Ignore start events, which carry no batch progress."""

    def onQueryProgress(self, event) -> None:
        """Record progress for the batch that just completed."""
        self.record([event.progress])

    def onQueryTerminated(self, event) -> None:
        """Ignore termination events, which carry no batch progress."""

    def _file(self, query_id: str, batch_id: int) -> HadoopPath:
        return self._root / query_id / f"{batch_id:012d}.json"

    def _save(self, report: StreamingQueryProgress) -> None:
        file = self._file(str(report.id), report.batchId)
        if file.exists():
            return
        write_metrics = report.observedMetrics.get(WRITTEN)
        file.write_json(
            {
                "query_name": report.name,
                "query_id": str(report.id),
                "run_id": str(report.runId),
                "batch_id": report.batchId,
                "started_at": report.timestamp,
                "input_rows": report.numInputRows,
                "written_rows": write_metrics["rows"] if write_metrics else 0,
                "input_rows_per_second": _rate(report.inputRowsPerSecond),
                "processed_rows_per_second": _rate(report.processedRowsPerSecond),
                "duration_ms": report.durationMs["triggerExecution"],
            }
        )


def _rate(rows_per_second: float | None) -> float:
    return (
        rows_per_second if rows_per_second and math.isfinite(rows_per_second) else 0.0
    )
