"""Normalise readings to their device type's canonical unit, which ingestion does not enforce."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.operators.columns import with_computed_columns
from gaugelake.schema import LAKE_SCHEMA, extend_schema
from gaugelake.sources.folder_table import PartitionedTable, lake_table

# Alternative spellings of each device type's canonical unit.
UNIT_ALIASES = {"temperature": ("C", "℃", "Â°C"), "humidity": ("%RH", "pct")}

_REPAIRED_SCHEMA = extend_schema(
    LAKE_SCHEMA, StructType().add("sent_unit", "string").add("outcome", "string")
)


def get_repaired_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a lake table with additional ``sent_unit`` and repair ``outcome`` columns."""
    return lake_table(spark, path, _REPAIRED_SCHEMA)


def normalise_units(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Normalise each reading's unit and record the ``outcome``.

    The outcome is ``unchanged``, ``converted`` (from °F), ``relabelled`` or ``quarantined``.
    A unit is relabelled if it matches the canonical unit ignoring padding and ASCII case, or is
    listed in ``UNIT_ALIASES``. Units are never inferred from values.
    """
    sent_unit = F.col("unit")
    canonical_unit = F.col("own_unit")
    type_col = F.col("device_type")
    is_alias = _normalise_unit_text(sent_unit) == _normalise_unit_text(canonical_unit)
    for device_type, aliases in UNIT_ALIASES.items():
        is_alias |= (type_col == device_type) & sent_unit.isin(*aliases)
    outcome = (
        F.when(canonical_unit.isNull(), "quarantined")
        .when(sent_unit == canonical_unit, "unchanged")
        .when((type_col == "temperature") & (sent_unit == "°F"), "converted")
        .when(is_alias, "relabelled")
        .otherwise("quarantined")
    )
    unit_lookup = F.broadcast(
        device_types.select(type_col, sent_unit.alias("own_unit"))
    )
    joined = readings.select(LAKE_SCHEMA.names).join(unit_lookup, "device_type", "left")
    is_converted = F.col("outcome") == "converted"
    is_quarantined = F.col("outcome") == "quarantined"
    repairs = {
        "value": F.when(is_converted, (F.col("value") - 32) * 5 / 9).otherwise(
            F.col("value")
        ),
        "unit": F.when(is_quarantined, sent_unit).otherwise(canonical_unit),
        "sent_unit": sent_unit,
    }
    return (
        with_computed_columns(joined, outcome=outcome)
        .withColumns(repairs)
        .select(_REPAIRED_SCHEMA.names)
    )


def repair_units(
    readings: DataFrame,
    device_types: DataFrame,
    target: PartitionedTable,
    quarantine: PartitionedTable,
) -> None:
    """Normalise units and write each reading to ``target`` or ``quarantine``.

    Both tables come from ``get_repaired_table``. Rows they already contain are skipped.
    """
    normalised = normalise_units(readings, device_types)
    target.top_up(normalised.filter(F.col("outcome") != "quarantined"))
    quarantine.top_up(normalised.filter(F.col("outcome") == "quarantined"))


def _normalise_unit_text(unit: Column) -> Column:
    return F.translate(F.trim(unit), ascii_uppercase, ascii_lowercase)
