"""Replace expired raw readings with daily summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.readings import is_finite
from gaugelake.sources.folder_table import PartitionedTable

_SUMMARY_KEY = ["event_date", "device_id", "device_type", "unit"]
_SUMMARY_SCHEMA = (
    "event_date date, device_id string, device_type string, unit string, reading_count long, "
    "min_value double, max_value double, value_sum double, value_count long"
)


def get_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the summary table, partitioned by date. A day expired over several runs has several rows."""
    return PartitionedTable(
        spark, path, StructType.fromDDL(_SUMMARY_SCHEMA), ["event_date"]
    )


def expire(
    lake: PartitionedTable, summaries: PartitionedTable, keep_from: date
) -> list[str]:
    """Summarise and remove the partitions dated before ``keep_from``, and return them.

    Both steps are committed as one change, so an interrupted run neither loses nor double-counts a
    day. The raw files are moved to the lake's ``_retired`` directory; clear it to reclaim space.
    """
    lake.finish_pending_change()
    expired = lake.read().filter(F.col("event_date") < keep_from)
    partitions = lake.folders_of(expired)
    lake.replace(partitions, None, hand_over=[(summaries, _summarise_daily(expired))])
    return partitions


def read_daily_history(
    lake: PartitionedTable, summaries: PartitionedTable
) -> DataFrame:
    """Return daily aggregates for the full history, with ``tier`` set to summary or raw."""
    summary_tier = summaries.read().withColumn("tier", F.lit("summary"))
    raw_tier = _summarise_daily(lake.read()).withColumn("tier", F.lit("raw"))
    return (
        summary_tier.unionByName(raw_tier)
        .groupBy(*_SUMMARY_KEY, "tier")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean_value"),
        )
    )


def _summarise_daily(readings: DataFrame) -> DataFrame:
    finite_value = F.when(is_finite("value"), F.col("value"))
    return readings.groupBy(_SUMMARY_KEY).agg(
        F.count("*").alias("reading_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.sum(finite_value).alias("value_sum"),
        F.count(finite_value).alias("value_count"),
    )
