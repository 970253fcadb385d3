"""Migrate readings from the unvalidated legacy flat layout into a lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_date
from gaugelake.functions.rules import failed_rule_names, ingest_faults, is_accepted
from gaugelake.operators.periods import build_time_range_filter
from gaugelake.schema import READING_COLUMNS
from gaugelake.sources.folder_table import PartitionedTable
from gaugelake.sources.workspace import materialize


def classify_migration_rows(legacy: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each legacy row with its ``event_date`` and migration ``outcome``.

    The outcome is ``rejected`` if the row fails ingest validation, ``already_stored`` if
    ``existing`` has an identical row, and ``migrated`` otherwise.
    """
    dated = legacy.select(*READING_COLUMNS, utc_date("event_time").alias("event_date"))
    # Filter by time range: the layouts overlap by hours, while the lake holds years of data.
    in_range = existing.filter(build_time_range_filter(legacy))
    overlap = in_range.select(
        *READING_COLUMNS, F.lit(True).alias("is_stored")
    ).distinct()
    outcome = (
        F.when(~is_accepted(), "rejected")
        .when(F.col("is_stored"), "already_stored")
        .otherwise("migrated")
    )
    joined = dated.join(materialize(overlap), READING_COLUMNS, "left")
    return joined.select(*READING_COLUMNS, "event_date", outcome.alias("outcome"))


def migrate(
    legacy: DataFrame,
    existing: DataFrame,
    target: PartitionedTable,
    quarantine_path: str,
) -> DataFrame:
    """Append migrated rows to ``target``, quarantine rejected rows, and return all outcomes.

    The quarantine is partitioned by the set of failed fields. The legacy data is not modified. Each
    output receives only its missing rows, preserving duplicate counts, so a rerun writes nothing
    and a run on different or extended legacy data writes only the new rows.
    """
    classified = materialize(classify_migration_rows(legacy, existing))
    target.top_up(classified.filter(F.col("outcome") == "migrated"))
    failed_fields = failed_rule_names(ingest_faults()).alias("failed_fields")
    rejected = classified.filter(F.col("outcome") == "rejected").select(
        *READING_COLUMNS, failed_fields
    )
    quarantine = PartitionedTable(
        target.spark, quarantine_path, rejected.schema, ["failed_fields"]
    )
    quarantine.top_up(rejected)
    return classified
