"""Base class and helpers for streaming materialized views.

None of the views uses a watermark. Readings can arrive weeks late or be dated years ahead, and a
backlog is read in no particular order, so any watermark would silently drop valid readings.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaugelake.session import LARGE_STATE_CONF, session_defaults
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.state_table import StateTable
from gaugelake.streaming.runner import Schedule, run_queries


class MaterializedView(ABC):
    """A view updated incrementally from a stream, with its tables and checkpoints under ``path``.

    Rerunning on the same path resumes from the checkpoints, and batch retries are idempotent.
    """

    # Whether the streaming state grows without bound and should therefore be stored on disk.
    _remembers_history = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)

    def run(self, stream: DataFrame, schedule: Schedule) -> None:
        """Update the view from ``stream`` according to ``schedule``."""
        if (self.root / "tables").exists() and not (self.root / "checkpoints").exists():
            raise ValueError(
                f"{self.root} has tables but no checkpoints to resume them from"
            )
        with session_defaults(
            self.spark, LARGE_STATE_CONF if self._remembers_history else {}
        ):
            run_queries(self.spark, self._writers(stream), schedule)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the updated view."""
        self.run(stream, Schedule(drain=True))
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writers that maintain the view's tables."""

    def _table_path(self, name: str) -> str:
        return (self.root / "tables" / name).uri

    def _checkpoint(self, query_name: str) -> str:
        return (self.root / "checkpoints" / query_name).uri

    def _state_table(self, name: str, schema: str, key: Sequence[str]) -> StateTable:
        return StateTable(self.spark, self._table_path(name), schema, key)

    def _daily_table(self, name: str, schema: str) -> PartitionedTable:
        """Return an append-only table partitioned by the last column of ``schema``, a date."""
        parsed_schema = StructType.fromDDL(schema)
        return PartitionedTable(
            self.spark, self._table_path(name), parsed_schema, parsed_schema.names[-1:]
        )

    def _each_batch(
        self,
        query_name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a writer that passes new rows or updated aggregates to ``batch_handler``."""
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .option("checkpointLocation", self._checkpoint(query_name))
            .queryName(query_name)
        )

    def _appending(
        self, query_name: str, df: DataFrame, table: PartitionedTable
    ) -> DataStreamWriter:
        return table.stream_writer(df, self._checkpoint(query_name)).queryName(
            query_name
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    Batches are identified by their timestamp, which Spark preserves when a batch is retried.
    """
    grouped = stream.withColumn("batch", F.current_timestamp()).groupBy(stream.columns)
    batch_ranges = grouped.agg(
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")
    )
    return batch_ranges.filter(F.col("first_batch") == F.col("last_batch")).select(
        stream.columns
    )


def upsert_aggregates(table: StateTable, changed: DataFrame, batch_id: int) -> None:
    """Upsert a batch's updated aggregates, unless a previous attempt already wrote them."""
    if not table.upsert(batch_id, changed):
        force_batch_evaluation(changed)


def force_batch_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a batch with a no-op write.

    Spark commits a batch's state only if the batch is computed, even on a retry.
    """
    batch_df.write.format("noop").mode("append").save()
