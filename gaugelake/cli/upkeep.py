"""Commands that modify a lake. Run one at a time per lake; each is safe to interrupt and rerun."""

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from gaugelake.cli.commands import add_command, positive
from gaugelake.functions.clock import DAY
from gaugelake.maintenance import (
    backfill,
    compaction,
    deduplication,
    migration,
    orphans,
    promotion,
    refiling,
    replay,
    retention,
    units,
    unregistered,
    upsert,
)
from gaugelake.operators.generation import build_default_device_types
from gaugelake.sources.folder_table import dead_letter_table, lake_table

_LAKE_HELP = "the lake to change"
_MEGABYTE = 2**20

log = logging.getLogger(__name__)


def add_commands(subparsers) -> None:
    """Register the data loading and lake maintenance subcommands."""
    _add_loading_commands(subparsers)
    _add_maintenance_commands(subparsers)


def _add_loading_commands(subparsers) -> None:
    add_command(
        subparsers,
        "promote",
        _promote,
        landing="the lake that the ingest writes",
        lake=_LAKE_HELP,
        checkpoint="where to note which files have been carried over",
    )
    add_command(
        subparsers,
        "backfill",
        _backfill,
        export="a folder of JSON-lines files",
        lake=_LAKE_HELP,
        dead_letters="where rejected lines go",
    )
    add_command(
        subparsers,
        "replay",
        _replay,
        dead_letters="the dead letters to try",
        lake=_LAKE_HELP,
        remaining="where those beyond repair go",
    )
    add_command(
        subparsers,
        "migrate",
        _migrate,
        flat="the flat readings",
        stored="the lake whose rows are not to be doubled",
        lake=_LAKE_HELP,
        quarantine="where invalid rows go",
    )
    upsert_parser = add_command(
        subparsers, "upsert", _upsert, messages="message files", lake=_LAKE_HELP
    )
    upsert_parser.add_argument(
        "--trust-folders",
        action="store_true",
        help="look for a stored reading only under the date of its own time",
    )


def _add_maintenance_commands(subparsers) -> None:
    compact_parser = add_command(subparsers, "compact", _compact, lake=_LAKE_HELP)
    compact_parser.add_argument(
        "--file-megabytes",
        type=positive,
        default=compaction.TARGET_FILE_BYTES // _MEGABYTE,
        help="the file size to aim for (default: %(default)s)",
    )
    expire_parser = add_command(
        subparsers, "expire", _expire, lake=_LAKE_HELP, summaries="where summaries go"
    )
    expire_parser.add_argument(
        "--keep-from",
        required=True,
        type=date.fromisoformat,
        help="the first day to keep raw",
    )
    add_command(
        subparsers,
        "remove-unregistered",
        _quarantine_unregistered,
        lake=_LAKE_HELP,
        devices="the table of registered devices",
        quarantine="where the other senders' rows go",
    )
    add_command(subparsers, "refile", _repartition_by_utc_date, lake=_LAKE_HELP)
    add_command(
        subparsers,
        "deduplicate",
        _deduplicate,
        lake="the lake to read",
        target="a new path",
    )
    add_command(
        subparsers,
        "repair-units",
        _repair_units,
        lake="the lake to read",
        target="where the repaired lake goes",
        quarantine="where readings in unknown units go",
    )
    sweep_parser = add_command(
        subparsers,
        "sweep",
        _sweep_orphan_files,
        landing="the lake that the ingest writes",
        quarantine="where uncommitted files go",
    )
    sweep_parser.add_argument(
        "--ingest-stopped",
        action="store_true",
        help="also take files newer than the last commit",
    )


def _promote(spark: SparkSession, options: Namespace) -> None:
    """Promote newly ingested readings to a lake that the other commands can modify."""
    landing = lake_table(spark, options.landing).required()
    promotion.promote(landing, lake_table(spark, options.lake), options.checkpoint)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load unprocessed JSON Lines files, applying the ingest validation rules."""
    dead_letters = dead_letter_table(spark, options.dead_letters)
    backfill.backfill(options.export, lake_table(spark, options.lake), dead_letters)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Repair dead letters that have only formatting errors and write their readings to the lake."""
    dead_letters = dead_letter_table(spark, options.dead_letters).required().read()
    unrepairable_table = dead_letter_table(spark, options.remaining)
    replay.replay(dead_letters, lake_table(spark, options.lake), unrepairable_table)


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate readings from the legacy flat layout into a lake."""
    legacy_readings = spark.read.parquet(options.flat)
    existing_lake = lake_table(spark, options.stored).required()
    target = lake_table(spark, options.lake)
    outcomes = migration.migrate(
        legacy_readings, existing_lake.read(), target, options.quarantine
    )
    outcomes.groupBy("outcome").count().show()


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert new, late and revised readings into a lake, keeping the most recently sent version."""
    lake = lake_table(spark, options.lake)
    messages = spark.read.parquet(options.messages)
    log.info(
        "changed %d folders", len(upsert.upsert(lake, messages, options.trust_folders))
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in each partition."""
    lake = lake_table(spark, options.lake).required()
    stats_before = compaction.compact(lake, options.file_megabytes * _MEGABYTE)
    log.info(
        "compacted %d folders", stats_before.filter("files > wanted_files").count()
    )


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Replace old readings with daily summaries."""
    lake = lake_table(spark, options.lake).required()
    summaries = retention.get_summary_table(spark, options.summaries)
    log.info(
        "expired %d folders", len(retention.expire(lake, summaries, options.keep_from))
    )


def _quarantine_unregistered(spark: SparkSession, options: Namespace) -> None:
    """Move readings from unregistered devices to a quarantine table."""
    lake = lake_table(spark, options.lake).required()
    devices = spark.read.parquet(options.devices)
    changed_partitions = unregistered.remove_unregistered(
        lake, devices, lake_table(spark, options.quarantine)
    )
    log.info("changed %d folders", len(changed_partitions))


def _repartition_by_utc_date(spark: SparkSession, options: Namespace) -> None:
    """Move readings partitioned by local date to their UTC date partition."""
    log.info(
        "changed %d folders",
        len(refiling.fix_date_partitions(lake_table(spark, options.lake).required())),
    )


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Write a deduplicated copy of a lake to a new path."""
    deduplication.write_deduplicated(
        lake_table(spark, options.lake).required().read(), options.target
    )


def _repair_units(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of a lake with every reading in its device type's canonical unit."""
    output_tables = (
        units.get_repaired_table(spark, path)
        for path in (options.target, options.quarantine)
    )
    readings = lake_table(spark, options.lake).required().read()
    units.repair_units(readings, build_default_device_types(spark), *output_tables)


def _sweep_orphan_files(spark: SparkSession, options: Namespace) -> None:
    """Quarantine uncommitted files left in the landing lake by crashed batches."""
    landing = lake_table(spark, options.landing)
    quarantine = lake_table(spark, options.quarantine)
    moved_count = orphans.quarantine_orphan_files(
        landing.required(), quarantine, 0 if options.ingest_stopped else DAY
    )
    log.info("moved %d files", moved_count)
