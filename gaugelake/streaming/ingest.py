"""The ingest service, which routes one topic to a lake and a dead-letter table.

Each sink has its own query and checkpoint, so it gets Spark's exactly-once file commits and can be
moved or rebuilt independently. The queries are stateless and have no watermark: late readings are
always written to their event date partition, and duplicate messages are not deduplicated.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.rules import first_failure_label, passes_rules, strict_faults
from gaugelake.operators import parsing
from gaugelake.schema import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_QUERY,
    LAKE_SCHEMA,
    LAKE_QUERY,
    OPTIONAL_FIELDS_SCHEMA,
    QUARANTINE_SCHEMA,
    extend_schema,
)
from gaugelake.sources.folder_table import dead_letter_table, lake_table
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.stream_logs import Checkpoint
from gaugelake.sources.topic import StartPosition
from gaugelake.streaming.progress import ProgressTable
from gaugelake.streaming.runner import Schedule, run_queries
from gaugelake.streaming.settings import IngestSettings

# Maps each strict validation error code to the rule name recorded as the quarantine reason.
_RULE_BY_ERROR_CODE = {
    "malformed_json": "malformed_json",
    "missing_fields": "key_set",
    "extra_fields": "key_set",
    "device_id_required": "device_id",
    "device_type_unknown": "device_type",
    "timestamp_required": "timestamp",
    "timestamp_not_iso": "timestamp",
    "value_not_numeric": "value",
    "unit_mismatch": "unit",
    "status_unknown": "status",
}


class IngestService:
    """Run the lake and dead-letter queries. Settings are validated on construction.

    ``clock`` overrides the processing time used as the rejection time of dead letters.
    """

    def __init__(
        self, spark: SparkSession, settings: IngestSettings, clock: Column | None = None
    ):
        settings.check()
        settings.check_connectors(spark)
        self.spark = spark
        self.settings = settings
        self.topic = settings.open_topic()
        self._clock = clock
        self._is_strict = settings.rules == "strict"
        optional_fields = OPTIONAL_FIELDS_SCHEMA if settings.optional_fields else []
        self.lake = lake_table(
            spark, settings.lake_path, extend_schema(LAKE_SCHEMA, optional_fields)
        )
        self.dead_letters = dead_letter_table(
            spark,
            settings.dead_letter_path,
            QUARANTINE_SCHEMA if self._is_strict else DEAD_LETTER_SCHEMA,
        )
        self._outputs = {LAKE_QUERY: self.lake, DEAD_LETTER_QUERY: self.dead_letters}
        self._checkpoints = {
            LAKE_QUERY: settings.lake_checkpoint,
            DEAD_LETTER_QUERY: settings.dead_letter_checkpoint,
        }
        self.progress = None
        if settings.progress_path:
            self.progress = ProgressTable(
                spark, settings.progress_path, self._checkpoints
            )

    def run(
        self,
        drain: bool = False,
        stop: threading.Event | None = None,
        starts: Mapping[str, StartPosition] | None = None,
    ) -> None:
        """Run both queries until either terminates or ``stop`` is set.

        With ``drain``, process all available input and then return.

        ``starts`` overrides ``starting_offsets`` per query name. Like that setting, it applies only
        to the first run; later runs resume from the checkpoints.
        """
        self._run(list(self._outputs), starts or {}, self._schedule(drain, stop))

    def run_alone(
        self, query_name: str, drain: bool = False, stop: threading.Event | None = None
    ) -> None:
        """Run only one of the two queries, for example to rebuild its output."""
        self._run([query_name], {}, self._schedule(drain, stop))

    def prepare(self, starts: Mapping[str, StartPosition] | None = None) -> None:
        """Resolve and save starting offsets from the topic's current state, without running."""
        default_starts = {}
        if self.settings.starting_offsets == "earliest":
            default_starts = dict.fromkeys(
                self._outputs, self.topic.beginning(self.spark)
            )
        self._settled_writers(list(self._outputs), {**default_starts, **(starts or {})})

    def saved_starts(self) -> dict[str, StartPosition]:
        """Return the saved start position of each query that has one."""
        files = {
            query_name: self._start_file(query_name) for query_name in self._outputs
        }
        return {
            name: StartPosition.from_json(file.read_json())
            for name, file in files.items()
            if file.exists()
        }

    def stored_rows(self) -> DataFrame:
        """Return the union of lake readings and dead-letter ``raw_json``, tagged by query name."""
        readings = self.lake.read().select(F.lit(LAKE_QUERY).alias("query_name"), "*")
        dead_letters = self.dead_letters.read().select(
            F.lit(DEAD_LETTER_QUERY).alias("query_name"), "raw_json"
        )
        return readings.unionByName(dead_letters, allowMissingColumns=True)

    def stored_counts(self) -> DataFrame:
        """Return row counts per lake partition, plus the dead-letter total (partition ``*``)."""
        partition_counts = self.lake.row_counts().select(
            F.lit(LAKE_QUERY).alias("query_name"), self.lake.folder(), "row_count"
        )
        dead_letter_total = self.dead_letters.read().agg(
            F.lit(DEAD_LETTER_QUERY), F.lit("*"), F.count("*")
        )
        return partition_counts.union(dead_letter_total)

    def _schedule(self, drain: bool, stop: threading.Event | None) -> Schedule:
        return Schedule(
            self.settings.trigger_interval, drain, stop or threading.Event()
        )

    def _run(
        self,
        query_names: list[str],
        overrides: Mapping[str, StartPosition],
        schedule: Schedule,
    ) -> None:
        with self._withdrawn_on_failure():
            writers = self._settled_writers(query_names, overrides)
            if not self.progress:
                run_queries(self.spark, writers, schedule)
                return
            for name in query_names:
                checkpoint = Checkpoint(self.spark, self._checkpoints[name])
                self.progress.fill_gaps(
                    name, checkpoint, self.topic, self._outputs[name]
                )
            # Listener events are asynchronous, so the final reports may not arrive before shutdown.
            with self.progress.listening():
                run_queries(
                    self.spark, writers, schedule, on_end=self.progress.record_recent
                )

    @contextmanager
    def _withdrawn_on_failure(self) -> Iterator[None]:
        """Archive the new checkpoints if the first run fails before writing any rows."""
        checkpoint_dirs = [
            HadoopPath(self.spark, path) for path in self._checkpoints.values()
        ]
        is_first_run = not any(
            checkpoint_dir.has("[!_]*") for checkpoint_dir in checkpoint_dirs
        )
        try:
            yield
        except Exception:
            if is_first_run and not any(
                output.is_written() for output in self._outputs.values()
            ):
                for checkpoint_dir in checkpoint_dirs:
                    archive_dir = checkpoint_dir / f"_failed-{uuid.uuid4().hex}"
                    for entry in checkpoint_dir.glob("[!_]*"):
                        entry.move_to(archive_dir / entry.name)
            raise

    def _writer(self, query_name: str, start: StartPosition) -> DataStreamWriter:
        messages = self.topic.read_stream(self.spark, start)
        df = (
            self._readings(messages)
            if query_name == LAKE_QUERY
            else self._rejects(messages)
        )
        return (
            self._outputs[query_name]
            .stream_writer(df, self._checkpoints[query_name])
            .queryName(query_name)
        )

    def _readings(self, messages: DataFrame) -> DataFrame:
        readings = parsing.parse_accepted_messages(messages)
        if self._is_strict:
            return parsing.apply_strict_types(readings).filter(
                passes_rules(strict_faults())
            )
        return (
            parsing.with_optional_fields(readings)
            if self.settings.optional_fields
            else readings
        )

    def _rejects(self, messages: DataFrame) -> DataFrame:
        parsed_df = parsing.parse_suspect_messages(messages)
        if not self._is_strict:
            return parsing.dead_letters(parsed_df, self._clock)
        reason = first_failure_label(strict_faults(), _RULE_BY_ERROR_CODE)
        rejected_df = (
            parsing.apply_strict_types(parsed_df)
            .withColumn("reason", reason)
            .dropna(subset="reason")
        )
        return parsing.with_rejection_time(rejected_df, self._clock).select(
            QUARANTINE_SCHEMA.names
        )

    def _settled_writers(
        self, query_names: list[str], overrides: Mapping[str, StartPosition]
    ) -> list[DataStreamWriter]:
        """Build writers, resolving each start position once and saving it with the checkpoint.

        The topic's end offsets are fetched once for both queries. With separate lookups, a message
        arriving in between could be skipped by the query that should have written it.
        Positions are saved only after the source is open and the checkpoints are known to be
        compatible.
        """
        saved_starts = self.saved_starts()
        default_start = StartPosition()
        if self.settings.starting_offsets == "latest" and self._outputs.keys() - {
            *saved_starts,
            *overrides,
        }:
            default_start = next(iter(saved_starts.values()), None) or self.topic.end(
                self.spark
            )
        starts = {
            name: saved_starts.get(name) or overrides.get(name, default_start)
            for name in self._outputs
        }
        writers = [self._writer(name, starts[name]) for name in query_names]
        for query_name in starts.keys() - saved_starts.keys():
            self._start_file(query_name).write_json(asdict(starts[query_name]))
        return writers

    def _start_file(self, query_name: str) -> HadoopPath:
        return HadoopPath(self.spark, self._checkpoints[query_name]) / "start.json"


def get_resume_positions(batch_offsets: DataFrame) -> dict[str, StartPosition]:
    """Return each ingest query's resume position: its last committed end offset per partition."""
    offsets = {LAKE_QUERY: {}, DEAD_LETTER_QUERY: {}}
    committed_df = batch_offsets.filter(
        F.col("is_committed") & F.col("query_name").isin(*offsets)
    )
    end_offsets = committed_df.groupBy("query_name", "msg_partition").agg(
        F.max("end_offset")
    )
    for query_name, partition, offset in end_offsets.collect():
        offsets[query_name][partition] = offset
    return {
        query_name: StartPosition(partition_offsets)
        for query_name, partition_offsets in offsets.items()
    }
