"""Parse and serialize JSON message payloads. These expressions never raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.schema import PAYLOAD_SCHEMA

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def decode_payload(message_value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(message_value.cast("string"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants; return null for other input.

    Single quotes, duplicate keys and unquoted NaN or infinities are rejected as non-standard JSON.
    """
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        F.when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.isNotNull(), "number")
    )


def has_declared_type(json_object: Column, field: str) -> Column:
    """Check whether a field from ``parse_json_object`` has its expected type; null if absent."""
    actual_type = F.schema_of_variant(json_object[field])
    return (
        actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        if field == "value"
        else actual_type == "STRING"
    )


def serialize_reading() -> Column:
    """Serialize the current row's reading as UTF-8 JSON that round-trips losslessly."""
    fields = [
        F.col("event_time" if name == "timestamp" else name).alias(name)
        for name in PAYLOAD_SCHEMA.names
    ]
    return F.to_json(F.struct(*fields), _JSON_OPTIONS).cast("binary")
