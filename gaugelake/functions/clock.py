"""UTC time helpers, independent of the session time zone. Durations are in microseconds."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_NAIVE_TIMESTAMP_PATTERN = (
    r"^\s*+\d{4}(?:-\d\d?+(?:-\d\d?+(?:[T ][\d:.]++)?+)?+)?+\s*+\z"
)
_YEAR_PREFIX_PATTERN = r"^\s*+\d{4}-"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,9}})?{_ISO_ZONE_PATTERN}?)?\z"
)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (dt - utc_midnight(1970, 1, 1)) // timedelta(microseconds=1)


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", floor_to_multiple(dividend, divisor), F.lit(divisor))


def period_index(timestamp: Column | str, duration: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), duration)


def period_start(timestamp: Column | str, duration: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(timestamp), duration))


def date_of_day(day_number: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(day_number.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_day(period_index(timestamp, DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_timestamp(text: Column) -> Column:
    """Parse a device timestamp string, returning null if invalid. The time zone defaults to UTC.

    The string must begin with a four-digit year. A plain cast would also parse ``86400`` as a year
    and ``12:00:00`` as today, making a message's date partition depend on when it is replayed.
    """
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    normalized = F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), utc_text).when(
        text.rlike(_YEAR_PREFIX_PATTERN), text
    )
    return normalized.try_cast("timestamp")


def is_iso_format(text: Column) -> Column:
    """Check whether a string has ISO 8601 date format, optionally with a full time and time zone."""
    return text.rlike(_ISO_TIMESTAMP_PATTERN)


def has_timezone_suffix(text: Column) -> Column:
    """Check whether an ISO 8601 string ends with ``Z`` or a UTC offset."""
    return text.rlike(rf"{_ISO_ZONE_PATTERN}\z")
