"""Daily totals, updated incrementally as data is appended to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugelake.functions.readings import is_alert, is_usable
from gaugelake.schema import LAKE_PARTITION_COLUMNS
from gaugelake.sources.workspace import materialize, release
from gaugelake.streaming.live_view import MaterializedView, deduplicate_stream

_SUM_COLUMNS = [
    "reading_count",
    "alert_count",
    "device_count",
    "value_count",
    "value_sum",
]


class DailyTotals(MaterializedView):
    """Reading, alert and distinct device counts, plus the mean value, per lake partition.

    Each batch increments the totals of the partitions it touches, regardless of their age. To count
    each device once, (partition, device) pairs are kept as streaming state keys, and a batch looks
    up only the keys it contains. The lake must be append-only, since rewritten files would be
    double-counted.
    """

    _remembers_history = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = self._state_table(
            "totals",
            "event_date date, device_type string, reading_count long, alert_count long, "
            "device_count long, value_count long, value_sum double",
            key=LAKE_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        totals = self._totals.read()
        mean = F.try_divide("value_sum", "value_count")
        return totals.withColumn("mean_value", mean).drop("value_sum", "value_count")

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        reading_increments = stream.select(
            *LAKE_PARTITION_COLUMNS,
            F.lit(1).alias("reading_count"),
            is_alert().cast("int").alias("alert_count"),
            F.when(is_usable(), 1).otherwise(0).alias("value_count"),
            F.when(is_usable(), F.col("value")).alias("value_sum"),
        )
        new_devices = deduplicate_stream(
            stream.select(*LAKE_PARTITION_COLUMNS, "device_id")
        )
        device_increments = new_devices.select(
            *LAKE_PARTITION_COLUMNS, F.lit(1).alias("device_count")
        )
        increments = reading_increments.unionByName(
            device_increments, allowMissingColumns=True
        )
        return [self._each_batch("daily_totals", increments, self._update)]

    def _update(self, increments: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(_sum_by_partition(increments))
        previous_totals = self._totals.read(before=batch_id).join(
            batch_totals, LAKE_PARTITION_COLUMNS, "semi"
        )
        self._totals.upsert(
            batch_id, _sum_by_partition(previous_totals.unionByName(batch_totals))
        )
        release(batch_totals)


def _sum_by_partition(df: DataFrame) -> DataFrame:
    return df.groupBy(LAKE_PARTITION_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
