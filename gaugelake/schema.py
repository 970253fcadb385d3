"""Schemas, keys and constants for sensor messages and the tables derived from them."""

from pyspark.sql.types import StructType

# The data contract between producers and the ingest: the expected unit for each device type, and
# the statuses from least to most severe.
UNITS = {
    "temperature": "°C",
    "humidity": "%",
    "vibration": "g",
    "co2": "ppm",
    "sound": "dB",
}
STATUSES = ("OK", "WARN", "ALERT")
DEVICE_TYPES = tuple(UNITS)

# Existing deployments already use these names in their topics, logs and dead letters.
DEFAULT_TOPIC = "iot_sensors"
LAKE_QUERY = "iot_good_records"
DEAD_LETTER_QUERY = "iot_dead_letter"
DEAD_LETTER_REASON = "schema_validation_failed"

# SERIES_KEY identifies a time series and READING_KEY one reading within it. A full reading adds the
# measurement columns. The same reading key can be resent with different measurements.
SERIES_KEY = ["device_id", "device_type"]
READING_KEY = [*SERIES_KEY, "event_time"]
MEASUREMENT_COLUMNS = ["value", "unit", "status"]
READING_COLUMNS = [*READING_KEY, *MEASUREMENT_COLUMNS]
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def _build_schema(**field_types: str | StructType) -> StructType:
    schema = StructType()
    for name, data_type in field_types.items():
        schema.add(name, data_type)
    return schema


def extend_schema(schema: StructType, extra_fields: StructType) -> StructType:
    """Return a new schema with ``extra_fields`` appended to the fields of ``schema``."""
    return StructType([*schema, *extra_fields])


MESSAGE_SCHEMA = _build_schema(
    msg_offset="long",
    msg_partition="long",
    topic="string",
    msg_key="binary",
    msg_value="binary",
    msg_timestamp="timestamp",
    msg_timestamp_type="integer",
)

PAYLOAD_SCHEMA = _build_schema(
    device_id="string",
    device_type="string",
    timestamp="string",
    value="double",
    unit="string",
    status="string",
)

# Fields that only newer devices send. They never affect whether a message is accepted.
OPTIONAL_FIELDS_SCHEMA = _build_schema(firmware="string", battery="double")

LAKE_SCHEMA = _build_schema(
    device_id="string",
    device_type="string",
    value="double",
    unit="string",
    status="string",
    event_time="timestamp",
    event_date="date",
)
LAKE_PARTITION_COLUMNS = ["event_date", "device_type"]

DEAD_LETTER_SCHEMA = _build_schema(
    raw_json="string", rejected_at="timestamp", reason="string", rejected_date="date"
)
DEAD_LETTER_PARTITION_COLUMNS = ["rejected_date"]

QUARANTINE_SCHEMA = extend_schema(
    DEAD_LETTER_SCHEMA, _build_schema(msg_partition="long", msg_offset="long")
)

_BATCH_OFFSETS_SCHEMA = _build_schema(
    batch_id="long",
    query_name="string",
    msg_partition="long",
    start_offset="long",
    end_offset="long",
    planned_at="timestamp",
    is_committed="boolean",
)

_PROGRESS_POLL_SCHEMA = _build_schema(
    run_id="string",
    query_id="string",
    query_name="string",
    polled_at="timestamp",
    batch_id="long",
    num_input_rows="long",
    input_rows_per_second="double",
    duration_ms=_build_schema(
        trigger_execution="long",
        add_batch="long",
        latest_offset="long",
        wal_commit="long",
    ),
    status_message="string",
)

# Schemas of the tables that the built-in jobs read from a data directory.
TABLE_SCHEMAS = {
    "sensor_messages": MESSAGE_SCHEMA,
    "lake_readings": LAKE_SCHEMA,
    "local_date_readings": LAKE_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "flat_readings": StructType([LAKE_SCHEMA[name] for name in READING_COLUMNS]),
    "devices": _build_schema(device_id="string", device_type="string"),
    "device_types": _build_schema(
        device_type="string",
        unit="string",
        low_value="double",
        high_value="double",
        decimal_places="integer",
    ),
    "batch_offsets": _BATCH_OFFSETS_SCHEMA,
    "progress_polls": _PROGRESS_POLL_SCHEMA,
}
