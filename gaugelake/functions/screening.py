"""Regex fast path that identifies payloads passing every rule set without parsing them.

Most producers write the six fields in the same order and format. Matching that format is much
cheaper than parsing, so jobs that only look for violations parse just the unmatched payloads. The
pattern may miss any number of valid payloads, but it must never match an invalid one.
"""

import json
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schema import PAYLOAD_SCHEMA, STATUSES, UNITS

# Dates valid in every year: days 1-28, days 29-30 outside February, and day 31 in 31-day months.
_MONTH_DAY_PATTERNS = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
    r"(?:0[13-9]|1[0-2])-(?:29|30)",
    r"(?:0[13578]|1[02])-31",
)
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9}+)?+"
_ZONE_PATTERN = r"(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)?+"
_TIMESTAMP_PATTERN = rf"20\d\d-(?:{'|'.join(_MONTH_DAY_PATTERNS)})[T ]{_TIME_OF_DAY_PATTERN}{_ZONE_PATTERN}"
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d{0,15}+)(?:\.\d{1,17}+)?+"


@cache
def is_flawless() -> Column:
    """Return true only if ``raw_json`` is guaranteed to pass all rules. Never returns null."""
    device_id_pattern = _json_field_pattern("device_id", r'"[\w.:-]++"')
    fields_pattern = "|".join(
        _device_fields_pattern(device_type) for device_type in UNITS
    )
    pattern = rf"^\{{{device_id_pattern}, ?(?:{fields_pattern})\}}"
    return F.coalesce(F.col("raw_json").rlike(pattern), F.lit(False))


def _device_fields_pattern(device_type: str) -> str:
    """Build a regex matching all fields after ``device_id`` for one device type."""
    value_patterns = {
        "device_type": _json_enum_pattern(device_type),
        "timestamp": f'"{_TIMESTAMP_PATTERN}"',
        "value": _NUMBER_PATTERN,
        "unit": _json_enum_pattern(UNITS[device_type]),
        "status": _json_enum_pattern(*STATUSES),
    }
    return ", ?".join(
        _json_field_pattern(name, value_patterns[name])
        for name in PAYLOAD_SCHEMA.names[1:]
    )


def _json_field_pattern(name: str, value_pattern: str) -> str:
    return f'"{name}": ?{value_pattern}'


def _json_enum_pattern(*values: str) -> str:
    """Build a regex matching any of the values as a JSON string, with or without non-ASCII escapes."""
    literals = {
        json.dumps(value, ensure_ascii=ascii_only)
        for value in values
        for ascii_only in (True, False)
    }
    return "(?:" + "|".join(rf"\Q{literal}\E" for literal in sorted(literals)) + ")"
