"""Quarantine readings from unregistered devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.schema import LAKE_PARTITION_COLUMNS
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.workspace import materialize


def remove_unregistered(
    lake: PartitionedTable, devices: DataFrame, quarantine: PartitionedTable
) -> list[str]:
    """Move rows whose device is not in ``devices`` to ``quarantine``; return changed partitions.

    Both tables are committed together, so an interrupted run neither loses nor duplicates rows.
    """
    lake.finish_pending_change()
    existing = lake.read()
    unregistered = materialize(existing.join(devices, "device_id", "anti"))
    partitions = lake.folders_of(unregistered)
    registered = existing.filter(lake.is_in(partitions)).join(
        devices, "device_id", "semi"
    )
    lake.replace(partitions, registered, hand_over=[(quarantine, unregistered)])
    return partitions


def build_removal_report(
    lake: PartitionedTable, quarantine: PartitionedTable
) -> DataFrame:
    """Count retained rows, quarantined rows and quarantined devices per partition."""
    retained_counts = (
        lake.read().groupBy(LAKE_PARTITION_COLUMNS).agg(F.count("*").alias("kept_rows"))
    )
    removed_counts = (
        quarantine.read()
        .groupBy(LAKE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("removed_rows"),
            F.count_distinct("device_id").alias("removed_devices"),
        )
    )
    return retained_counts.join(removed_counts, LAKE_PARTITION_COLUMNS, "full").fillna(
        0
    )
