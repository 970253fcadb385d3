"""Projections of readings for ordered scans, with event time in epoch microseconds (``micros``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_usable, severity
from gaugelake.operators.joins import join_type_attributes
from gaugelake.schema import SERIES_KEY, STATUSES


def event_time_micros() -> Column:
    """Return the event time as microseconds since the Unix epoch."""
    return F.unix_micros("event_time").alias("micros")


def select_usable_values(readings: DataFrame) -> DataFrame:
    """Select the series key, event time and value of usable readings."""
    return readings.filter(is_usable()).select(
        *SERIES_KEY, event_time_micros(), "value"
    )


def select_status_severities(readings: DataFrame) -> DataFrame:
    """Select the device ID, event time and severity of readings with a known status."""
    known_status_df = readings.filter(F.col("status").isin(*STATUSES))
    return known_status_df.select(
        "device_id", event_time_micros(), severity().alias("severity")
    )


def with_tolerance(df: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add ``tolerance``, 10% of the device type's nominal range. Drop rows of unmatched types.

    The epsilon keeps floating-point error from deciding whether a change of exactly 10% exceeds it.
    """
    tolerance = (F.col("high_value") - F.col("low_value")) / 10 + 1e-6
    return join_type_attributes(df, device_types, tolerance.alias("tolerance"))
