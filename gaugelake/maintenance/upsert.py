"""Upsert new, late-arriving and revised readings into an existing lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_date
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.periods import build_time_range_filter
from gaugelake.schema import (
    READING_KEY,
    LAKE_PARTITION_COLUMNS,
    MEASUREMENT_COLUMNS,
    MESSAGE_KEY,
)
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.workspace import materialize

_CONTENT_COLUMNS = [*MEASUREMENT_COLUMNS, "event_date"]


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the most recently sent reading for each reading key in the accepted messages."""
    send_order = F.struct("msg_timestamp", *MESSAGE_KEY, *MEASUREMENT_COLUMNS)
    latest = (
        parse_accepted_messages(messages)
        .groupBy(READING_KEY)
        .agg(F.max(send_order).alias("last"))
    )
    return latest.select(
        *READING_KEY,
        *[f"last.{name}" for name in MEASUREMENT_COLUMNS],
        utc_date("event_time").alias("event_date"),
    )


def upsert(
    lake: PartitionedTable, messages: DataFrame, trust_folders: bool = False
) -> list[str]:
    """Upsert the latest reading per key, replacing all of its rows; return changed partitions.

    A partition is rewritten only if its content changes, so replaying the same messages is a
    no-op. For files outside the messages' event times, only the footer is read. With
    ``trust_folders``, existing rows are looked up only in the partitions for their event date.
    This avoids listing the other partitions, but assumes no row is in the wrong partition.
    """
    lake.finish_pending_change()
    updates = materialize(get_latest_readings(messages))
    existing = lake.read_days_of(updates) if trust_folders else lake.read()
    partitions = lake.folders_of(find_changed_partitions(existing, updates))
    merged = existing.join(updates, READING_KEY, "anti").unionByName(
        updates, allowMissingColumns=True
    )
    lake.replace(partitions, merged.filter(lake.is_in(partitions)))
    return partitions


def find_changed_partitions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the partitions where ``updates`` differ from the existing rows they replace."""
    replaced = existing.filter(build_time_range_filter(updates)).join(
        updates, READING_KEY, "semi"
    )
    removals = replaced.select(
        *READING_KEY, *_CONTENT_COLUMNS, F.lit(-1).alias("change")
    )
    additions = updates.select(
        *READING_KEY, *_CONTENT_COLUMNS, F.lit(1).alias("change")
    )
    net_changes = (
        removals.unionByName(additions)
        .groupBy(*READING_KEY, *_CONTENT_COLUMNS)
        .sum("change")
    )
    return net_changes.filter(F.col("sum(change)") != 0).select(LAKE_PARTITION_COLUMNS)
