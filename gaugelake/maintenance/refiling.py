"""Move readings that were partitioned by local date to their UTC date partition."""

from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_date
from gaugelake.sources.folder_table import PartitionedTable


def fix_date_partitions(lake: PartitionedTable) -> list[str]:
    """Move each reading to the partition for its UTC event date. Return the changed partitions.

    A writer that derives dates in its session time zone puts the hours around midnight in the wrong
    partition, where date filters miss them. Run this once when adopting such a lake.
    """
    lake.finish_pending_change()
    readings = lake.read()
    expected_date = utc_date("event_time")
    mismatched = readings.filter(F.col("event_date") != expected_date)
    affected_dates = F.explode(F.array("event_date", expected_date)).alias("event_date")
    partitions = lake.folders_of(mismatched.select(affected_dates, "device_type"))
    lake.replace(
        partitions,
        readings.filter(lake.is_in(partitions)).withColumn("event_date", expected_date),
    )
    return partitions
