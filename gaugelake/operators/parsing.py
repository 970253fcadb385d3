"""Parse message bytes into typed readings and dead letters. No transformation here shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import parse_timestamp, utc_date
from gaugelake.functions.payloads import (
    has_declared_type,
    parse_json_object,
    decode_payload,
)
from gaugelake.functions.rules import is_accepted
from gaugelake.functions.screening import is_flawless
from gaugelake.operators.columns import with_computed_columns, with_struct_fields
from gaugelake.schema import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_REASON,
    OPTIONAL_FIELDS_SCHEMA,
    PAYLOAD_SCHEMA,
)


def decode(messages_df: DataFrame) -> DataFrame:
    """Add ``raw_json``, the decoded text of each message."""
    return messages_df.withColumn("raw_json", decode_payload(F.col("msg_value")))


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse ``raw_json`` into payload columns and ``event_time`` using the lenient ingest rules.

    Missing or unparseable fields are null. If a payload is not a valid JSON object, all its fields
    are null, unless Spark's parser can isolate the error to one field. A number in a string field
    is coerced to a string.
    """
    parsed_df = with_struct_fields(payloads_df, F.from_json("raw_json", PAYLOAD_SCHEMA))
    return with_computed_columns(
        parsed_df, event_time=parse_timestamp(F.col("timestamp"))
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Decode and parse every message, adding ``raw_json``, payload columns and ``event_time``."""
    return parse_payloads(decode(messages_df))


def parse_suspect_messages(messages_df: DataFrame) -> DataFrame:
    """Parse like ``parse_messages``, but skip most of the messages that pass every rule set."""
    return parse_payloads(decode(messages_df).filter(~is_flawless()))


def parse_for_validation(messages_df: DataFrame) -> DataFrame:
    """Add ``is_flawless``, populating text and fields only for messages that fail prevalidation."""
    prevalidated_df = _prevalidate(decode(messages_df))
    suspect_json = F.when(~F.col("is_flawless"), F.col("raw_json"))
    return parse_payloads(prevalidated_df.withColumn("raw_json", suspect_json))


def with_optional_fields(parsed_df: DataFrame) -> DataFrame:
    """Add the ``OPTIONAL_FIELDS_SCHEMA`` fields, parsed separately so they cannot affect validation.

    A payload is reparsed only if it contains one of the field names, or a Unicode escape that could
    encode one.
    """
    raw_json = F.col("raw_json")
    may_have_optional_fields = F.greatest(
        *[
            raw_json.contains(marker)
            for marker in (*OPTIONAL_FIELDS_SCHEMA.names, "\\u")
        ]
    )
    return with_struct_fields(
        parsed_df,
        F.from_json(F.when(may_have_optional_fields, raw_json), OPTIONAL_FIELDS_SCHEMA),
    )


def apply_strict_types(parsed_df: DataFrame) -> DataFrame:
    """Set fields with the wrong JSON type to null, as the strict rules require.

    Also adds ``keys``: the top-level keys of a standard JSON object, null for any other payload.
    This needs a second parse, which is skipped for payloads that pass prevalidation.
    """
    prevalidated_df = (
        parsed_df if "is_flawless" in parsed_df.columns else _prevalidate(parsed_df)
    )
    is_known_valid = F.col("is_flawless")
    members = F.col("members")
    reparsed_df = with_computed_columns(
        prevalidated_df,
        members=F.when(~is_known_valid, parse_json_object(F.col("raw_json"))),
    )
    typed_cols = {
        f"typed_{name}": F.when(
            is_known_valid | has_declared_type(members, name), F.col(name)
        )
        for name in PAYLOAD_SCHEMA.names
    }
    keys = F.when(is_known_valid, F.lit(PAYLOAD_SCHEMA.names)).otherwise(
        F.map_keys(members)
    )
    return (
        with_computed_columns(reparsed_df, keys=keys, **typed_cols)
        .withColumns(dict(zip(PAYLOAD_SCHEMA.names, map(F.col, typed_cols))))
        .drop("members", *typed_cols)
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Keep the rows accepted into the lake and add their ``event_date`` partition column."""
    return parsed_df.filter(is_accepted()).withColumn(
        "event_date", utc_date("event_time")
    )


def parse_accepted_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages into readings and keep those accepted into the lake."""
    return filter_accepted(parse_messages(messages_df))


def dead_letters(parsed_df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Return the rows that ``filter_accepted`` drops as dead letters, with their payload intact."""
    rejected_df = parsed_df.filter(~is_accepted()).withColumn(
        "reason", F.lit(DEAD_LETTER_REASON)
    )
    return with_rejection_time(rejected_df, clock).select(DEAD_LETTER_SCHEMA.names)


def with_rejection_time(
    rejected_df: DataFrame, clock: Column | None = None
) -> DataFrame:
    """Add ``rejected_at`` and ``rejected_date``, using processing time by default."""
    now = F.current_timestamp() if clock is None else clock
    return rejected_df.withColumns({"rejected_at": now, "rejected_date": utc_date(now)})


def _prevalidate(payloads_df: DataFrame) -> DataFrame:
    return with_computed_columns(payloads_df, is_flawless=is_flawless())
