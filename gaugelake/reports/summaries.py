"""Lake queries and aggregations for dashboards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, period_start
from gaugelake.functions.moments import sample_stddev
from gaugelake.functions.readings import is_alert, is_finite, is_usable
from gaugelake.schema import LAKE_PARTITION_COLUMNS, SERIES_KEY, STATUSES
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.workspace import materialize


def read_date_range(
    lake: PartitionedTable, start_date: date, end_date: date, device_type: str
) -> DataFrame:
    """Read one device type's readings for an inclusive date range, pruning all other partitions."""
    dates = [
        str(start_date + timedelta(days))
        for days in range((end_date - start_date).days + 1)
    ]
    return lake.read_days(dates).filter(F.col("device_type") == device_type)


def compute_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute statistics of usable values per series and UTC hour."""
    by_hour = readings.filter(is_usable()).groupBy(
        *SERIES_KEY, period_start("event_time", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("reading_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        sample_stddev("value").alias("stddev_value"),
        F.max(F.struct("event_time", "value"))["value"].alias("latest_value"),
        F.count_if(is_alert()).alias("alert_count"),
    )


def summarise_statuses(readings: DataFrame) -> DataFrame:
    """Count readings, statuses and devices by day and type, by day, by type, and overall.

    Rows are pre-aggregated per device and lake partition, so only the aggregates are replicated
    across the four grouping sets, and exact device counts need no further expansion.
    """
    count_exprs = {"reading_count": F.count("*")} | {
        f"{status.lower()}_count": F.count_if(F.col("status") == status)
        for status in STATUSES
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    per_partition = readings.groupBy(*LAKE_PARTITION_COLUMNS, "device_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    grouping_sets = [LAKE_PARTITION_COLUMNS, ["event_date"], ["device_type"], []]
    per_device = per_partition.groupingSets(
        [[*keys, "device_id"] for keys in grouping_sets],
        *LAKE_PARTITION_COLUMNS,
        "device_id",
    ).agg(*sum_exprs)
    has_date = F.isnotnull("event_date")
    has_type = F.isnotnull("device_type")
    level = (
        F.when(has_date & has_type, "day_type")
        .when(has_date, "day")
        .when(has_type, "type")
    )
    totals = per_device.groupBy(LAKE_PARTITION_COLUMNS).agg(
        *sum_exprs,
        F.count("*").alias("device_count"),
        F.count_if(F.col("alert_count") > 0).alias("alerting_devices"),
    )
    return totals.select(
        level.otherwise("total").alias("level"),
        F.coalesce(F.col("event_date").cast("string"), F.lit("*")).alias("day"),
        F.coalesce("device_type", F.lit("*")).alias("device_type"),
        *count_exprs,
        "device_count",
        "alerting_devices",
    )


def get_top_alerting_devices(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the devices with the most alerts per lake partition, counting distinct event times.

    Ranking uses only alerts, so other readings are shuffled only for the top-ranked devices.
    """
    device_keys = [*LAKE_PARTITION_COLUMNS, "device_id"]
    distinct_time_count = F.count_distinct("event_time")
    counts = (
        readings.filter(is_alert())
        .groupBy(device_keys)
        .agg(distinct_time_count.alias("alert_count"))
    )
    # Spark pushes the rank limit into each task before shuffling by the lake partition columns.
    rank_window = Window.partitionBy(LAKE_PARTITION_COLUMNS).orderBy(
        F.desc("alert_count"), "device_id"
    )
    top_devices = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return (
        readings.join(materialize(top_devices), device_keys)
        .groupBy(*LAKE_PARTITION_COLUMNS, "place", "device_id", "alert_count")
        .agg(distinct_time_count.alias("reading_count"))
    )


def summarise_firmware(readings: DataFrame) -> DataFrame:
    """Summarise readings and battery levels per lake partition and firmware (``""`` if null)."""
    battery = F.when(is_finite("battery"), F.col("battery"))
    return readings.groupBy(
        *LAKE_PARTITION_COLUMNS, F.coalesce("firmware", F.lit("")).alias("firmware")
    ).agg(
        F.count("*").alias("reading_count"),
        F.count(battery).alias("battery_count"),
        F.min(battery).alias("min_battery"),
    )
