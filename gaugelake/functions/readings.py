"""Predicates and derived columns for typed readings."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schema import STATUSES, UNITS


@cache
def own_unit() -> Column:
    """Return the canonical unit for the row's device type, or null for an unknown type."""
    unit_by_type = F.map_from_arrays(F.lit(list(UNITS)), F.lit(list(UNITS.values())))
    return F.try_element_at(unit_by_type, F.col("device_type"))


def is_finite(column: str) -> Column:
    """Check whether a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


@cache
def is_usable() -> Column:
    """Check whether the value is finite and in its device type's canonical unit."""
    return is_finite("value") & (F.col("unit") == own_unit())


def is_alert() -> Column:
    """Check whether the device reported an alert."""
    return F.col("status") == "ALERT"


@cache
def severity() -> Column:
    """Return the zero-based index of the status in ``STATUSES``, or -1 for an unknown status."""
    return (F.array_position(F.lit(list(STATUSES)), F.col("status")) - 1).cast("int")


def severity_to_status(level: Column) -> Column:
    """Map a severity level back to its status."""
    return F.get(F.lit(list(STATUSES)), level)
