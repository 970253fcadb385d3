"""Lake maintenance jobs. Each works on its own stored copy of the data directory's readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugelake.maintenance import (
    deduplication,
    migration,
    refiling,
    replay,
    retention,
    units,
    unregistered,
    upsert,
)
from gaugelake.maintenance.status_history import StatusHistory
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.plans.inputs import (
    read_dead_letters_for_parsing,
    read_messages_for_parsing,
    create_lake_copy,
)
from gaugelake.reports.summaries import read_date_range
from gaugelake.sources.folder_table import dead_letter_table, lake_table
from gaugelake.sources.tables import read_table, read_tables
from gaugelake.sources.workspace import new_scratch_path

REVIEW_WEEK = date(2026, 3, 9), date(2026, 3, 15)
KEEP_RAW_FROM = date(2026, 3, 9)


def lake_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the co2 readings for ``REVIEW_WEEK``, pruning all other partitions."""
    return read_date_range(
        create_lake_copy(spark, data_dir), *REVIEW_WEEK, device_type="co2"
    )


def lake_upsert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new, late and updated readings, and return the lake."""
    lake = create_lake_copy(spark, data_dir)
    upsert.upsert(lake, read_messages_for_parsing(spark, data_dir))
    return lake.read()


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated lake, and count each reading's copies and conflicting versions."""
    readings = read_table(spark, data_dir, "lake_readings")
    deduplicated_lake = deduplication.write_deduplicated(
        readings, new_scratch_path(spark, "distinct-lake")
    )
    return deduplication.with_version_count(deduplicated_lake.read())


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw data before ``KEEP_RAW_FROM`` with daily summaries, and return both tiers."""
    lake = create_lake_copy(spark, data_dir)
    summary_table = retention.get_summary_table(
        spark, new_scratch_path(spark, "daily-summaries")
    )
    retention.expire(lake, summary_table, KEEP_RAW_FROM)
    return retention.read_daily_history(lake, summary_table)


def lake_remove_unregistered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings from unregistered devices, and count retained and removed rows."""
    lake = create_lake_copy(spark, data_dir)
    quarantine_table = lake_table(spark, new_scratch_path(spark, "quarantine"))
    unregistered.remove_unregistered(
        lake, read_table(spark, data_dir, "devices"), quarantine_table
    )
    return unregistered.build_removal_report(lake, quarantine_table)


def lake_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move readings from local-date partitions to UTC-date partitions, and return the lake."""
    lake = create_lake_copy(spark, data_dir, "local_date_readings")
    refiling.fix_date_partitions(lake)
    return lake.read()


def lake_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings in their type's standard unit or quarantine them, and return all outcomes."""
    repaired_table = units.get_repaired_table(
        spark, new_scratch_path(spark, "repaired-lake")
    )
    quarantine_table = units.get_repaired_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    readings, device_types = read_tables(
        spark, data_dir, "lake_readings", "device_types"
    )
    units.repair_units(readings, device_types, repaired_table, quarantine_table)
    return repaired_table.read().union(quarantine_table.read())


def flat_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate flat-layout readings missing from the lake, and return each source row's outcome."""
    flat_df, existing_df = read_tables(
        spark, data_dir, "flat_readings", "lake_readings"
    )
    scratch_dir = new_scratch_path(spark, "migration")
    target_table = lake_table(spark, f"{scratch_dir}/lake")
    return migration.migrate(
        flat_df, existing_df, target_table, f"{scratch_dir}/quarantine"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay dead letters with recoverable errors, and return the recovered readings."""
    scratch_dir = new_scratch_path(spark, "replay")
    recovered_table = lake_table(spark, f"{scratch_dir}/lake")
    remaining_table = dead_letter_table(spark, f"{scratch_dir}/remaining")
    replay.replay(
        read_dead_letters_for_parsing(spark, data_dir), recovered_table, remaining_table
    )
    return recovered_table.read()


def status_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's status history from the lake, then merge in the topic's readings."""
    history = StatusHistory(spark, new_scratch_path(spark, "status-history"))
    history.merge(read_table(spark, data_dir, "lake_readings"))
    history.merge(parse_accepted_messages(read_messages_for_parsing(spark, data_dir)))
    return history.read()
