"""Streaming ingest that deduplicates readings before writing them to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.tasks import adaptive_shuffles
from gaugelake.schema import LAKE_SCHEMA
from gaugelake.sources.folder_table import lake_table
from gaugelake.streaming.live_view import (
    MaterializedView,
    force_batch_evaluation,
    deduplicate_stream,
)


class DistinctReadings(MaterializedView):
    """A lake with one row per distinct reading, no matter how late duplicates arrive.

    Every distinct reading is kept as a streaming state key, so a batch looks up only the keys it
    contains and never scans the lake.
    """

    _remembers_history = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.lake = lake_table(spark, self._table_path("lake"))

    def read(self) -> DataFrame:
        return self.lake.read()

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        readings = deduplicate_stream(
            parse_accepted_messages(stream).select(LAKE_SCHEMA.names)
        )
        return [self._each_batch("distinct_readings", readings, self._store)]

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        # The write needs AQE to cluster rows by partition. Without it, every task writes a file
        # to every partition.
        with adaptive_shuffles(readings.sparkSession):
            was_appended = self.lake.append(readings, f"batch-{batch_id}")
        if not was_appended:
            force_batch_evaluation(readings)
