"""Per-message validation. Each check takes a batch or streaming DataFrame and needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.clock import has_timezone_suffix
from gaugelake.functions.payloads import parse_json_object
from gaugelake.functions.screening import is_flawless
from gaugelake.operators.columns import with_computed_columns
from gaugelake.operators.parsing import (
    decode,
    parse_for_validation,
    parse_messages,
    apply_strict_types,
)
from gaugelake.schema import MESSAGE_KEY, PAYLOAD_SCHEMA


def ingest_verdicts(messages: DataFrame) -> DataFrame:
    """Validate each message against the ingest rules and list any invalid fields."""
    return _build_validation_results(
        parse_for_validation(messages), _format_errors(rules.ingest_faults())
    )


def parsed_verdicts(messages: DataFrame) -> DataFrame:
    """Return each message's typed fields and all its violations of the parsed-field rules."""
    errors = rules.failed_rule_names(rules.parsed_faults())
    results_df = _build_validation_results(
        parse_messages(messages), errors, *PAYLOAD_SCHEMA.names
    )
    return results_df.withColumnRenamed("timestamp", "timestamp_text")


def strict_verdicts(messages: DataFrame) -> DataFrame:
    """Validate each message against the strict rules and list all violations."""
    errors = _format_errors(rules.strict_faults())
    return _build_validation_results(
        apply_strict_types(parse_for_validation(messages)), errors
    )


def key_differences(messages: DataFrame) -> DataFrame:
    """Return the missing and extra keys of each standard JSON object that has any."""
    suspect_df = decode(messages).filter(~is_flawless())
    with_keys_df = with_computed_columns(
        suspect_df, keys=F.map_keys(parse_json_object(F.col("raw_json")))
    )
    missing = rules.missing_keys()
    extra = rules.extra_keys()
    has_key_mismatch = (F.size("keys") != len(PAYLOAD_SCHEMA)) | (F.size(missing) > 0)
    return with_keys_df.filter(F.isnotnull("keys") & has_key_mismatch).select(
        *MESSAGE_KEY,
        _to_sorted_csv(missing).alias("missing_keys"),
        _to_sorted_csv(extra).alias("extra_keys"),
    )


def validate_timestamps(messages: DataFrame) -> DataFrame:
    """Parse each message's timestamp and classify its conformance to ISO 8601 with a time zone."""
    raw_timestamp = F.col("timestamp")
    format_status = (
        F.when(raw_timestamp.isNull() | (raw_timestamp == ""), "missing")
        .when(F.isnull("event_time"), "unreadable")
        .when(~rules.has_iso_timestamp(), "not_iso")
        .when(has_timezone_suffix(raw_timestamp), "iso_zoned")
        .otherwise("iso_unzoned")
    )
    return parse_messages(messages).select(
        *MESSAGE_KEY,
        raw_timestamp.alias("timestamp_text"),
        "event_time",
        format_status.alias("verdict"),
    )


def _format_errors(failure_conditions: rules.FailureConditions) -> Column:
    return F.when(F.col("is_flawless"), "").otherwise(
        rules.failed_rule_names(failure_conditions)
    )


def _build_validation_results(
    parsed_df: DataFrame, errors: Column, *extra_cols: str
) -> DataFrame:
    results_df = parsed_df.select(*MESSAGE_KEY, *extra_cols, errors.alias("errors"))
    return results_df.withColumn("is_valid", F.col("errors") == "")


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
