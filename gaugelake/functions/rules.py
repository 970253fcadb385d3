"""The three message validation rule sets, from most to least lenient.

* **ingest** determines what is written to the lake. It requires every field, but accepts any unit
  and any parseable timestamp.
* **parsed** also requires the device type's canonical unit and an ISO 8601 timestamp.
* **strict** also requires standard JSON with exactly the six keys and the expected JSON types.

A rule set maps each rule name to its failure condition, in reporting order. Conditions are never
null, so every row either passes or fails. Values are not trimmed or case-folded.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.clock import is_iso_format
from gaugelake.functions.readings import own_unit
from gaugelake.schema import DEVICE_TYPES, PAYLOAD_SCHEMA, STATUSES

FailureConditions = Mapping[str, Column]


@cache
def ingest_faults() -> FailureConditions:
    """Return the conditions under which ingestion rejects a parsed row, keyed by field."""
    return {
        "device_id": _is_empty("device_id"),
        "device_type": _is_null_or_not_in("device_type", DEVICE_TYPES),
        "timestamp": F.isnull("event_time"),
        "value": F.isnull("value"),
        "unit": F.isnull("unit"),
        "status": _is_null_or_not_in("status", STATUSES),
    }


@cache
def parsed_faults() -> FailureConditions:
    """Return the failure conditions for the typed fields of a parsed row."""
    return {
        "device_id_required": _is_empty("device_id"),
        "device_type_unknown": _is_null_or_not_in("device_type", DEVICE_TYPES),
        "timestamp_required": _is_empty("timestamp"),
        "timestamp_not_iso": ~_is_empty("timestamp") & ~has_iso_timestamp(),
        "value_not_numeric": F.isnull("value"),
        "unit_required": _is_empty("unit"),
        "unit_mismatch": ~_is_empty("unit") & has_wrong_unit(),
        "status_unknown": _is_null_or_not_in("status", STATUSES),
    }


@cache
def strict_faults() -> FailureConditions:
    """Return the failure conditions for a strictly parsed row.

    ``malformed_json`` is mutually exclusive with all other failures.
    """
    has_key_mismatch = F.col("keys") != F.lit(PAYLOAD_SCHEMA.names)
    object_rules = {
        "missing_fields": has_key_mismatch & (F.size(missing_keys()) > 0),
        "extra_fields": has_key_mismatch & (F.size(extra_keys()) > 0),
        "device_id_required": _is_empty("device_id"),
        "device_type_unknown": _is_null_or_not_in("device_type", DEVICE_TYPES),
        "timestamp_required": F.isnull("timestamp"),
        "timestamp_not_iso": F.isnotnull("timestamp") & ~has_iso_timestamp(),
        "value_not_numeric": F.isnull("value"),
        "unit_mismatch": has_wrong_unit(),
        "status_unknown": _is_null_or_not_in("status", STATUSES),
    }
    is_object = F.isnotnull("keys")
    return {
        "malformed_json": ~is_object,
        **{name: is_object & condition for name, condition in object_rules.items()},
    }


def passes_rules(rules: FailureConditions) -> Column:
    """Check whether the row passes every rule."""
    return ~reduce(or_, rules.values())


@cache
def is_accepted() -> Column:
    """Check whether a parsed row passes the ingest rules and can be written to the lake."""
    return passes_rules(ingest_faults())


def failed_rule_names(rules: FailureConditions) -> Column:
    """Return the comma-separated names of the failed rules, or an empty string if all pass."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )


def first_failure_label(rules: FailureConditions, labels: Mapping[str, str]) -> Column:
    """Return the label of the first failed rule, or null if all pass."""
    return F.coalesce(
        *[F.when(condition, labels[name]) for name, condition in rules.items()]
    )


def has_iso_timestamp() -> Column:
    """Check whether the timestamp string is in ISO 8601 format and represents a valid time."""
    return F.isnotnull("event_time") & is_iso_format(F.col("timestamp"))


def has_wrong_unit() -> Column:
    """Check whether the device type is known and the unit differs from its canonical unit."""
    return F.isnotnull(own_unit()) & ~own_unit().eqNullSafe(F.col("unit"))


def missing_keys() -> Column:
    """Return payload keys missing from a strictly parsed row. Null-valued keys count as present."""
    return F.array_except(F.lit(PAYLOAD_SCHEMA.names), "keys")


def extra_keys() -> Column:
    """Return the top-level keys of a strictly parsed row that are not in the payload schema."""
    return F.array_except("keys", F.lit(PAYLOAD_SCHEMA.names))


def _is_empty(field: str) -> Column:
    return F.isnull(field) | (F.col(field) == "")


def _is_null_or_not_in(field: str, allowed: Sequence[str]) -> Column:
    return F.isnull(field) | ~F.col(field).isin(*allowed)
