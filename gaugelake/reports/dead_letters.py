"""Rejection diagnostics. The dead-letter table itself stores the same reason for every payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.rules import failed_rule_names, ingest_faults
from gaugelake.operators.parsing import parse_payloads

# Matches a whole ASCII alphanumeric token that contains a digit. Matching starts only at a token
# boundary and never backtracks, so it runs in linear time in the payload length.
_TOKEN_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters and affected devices by rejection date and failed fields."""
    failed_fields = failed_rule_names(ingest_faults()).alias("failed_fields")
    return (
        parse_payloads(dead_letters)
        .groupBy("rejected_date", failed_fields)
        .agg(
            F.count("*").alias("letter_count"),
            F.count_distinct(F.nullif("device_id", F.lit(""))).alias("device_count"),
            *_rejection_time_bounds(),
        )
    )


def summarise_payload_patterns(dead_letters: DataFrame) -> DataFrame:
    """Mask IDs, timestamps and numbers, then return each recurring pattern with an example."""
    payload = F.coalesce("raw_json", F.lit(""))
    patterns = dead_letters.groupBy(
        F.regexp_replace(payload, _TOKEN_WITH_DIGIT, "#").alias("shape")
    ).agg(
        F.count("*").alias("letter_count"),
        *_rejection_time_bounds(),
        F.min(payload).alias("example"),
    )
    return patterns.filter(F.col("letter_count") > 1)


def _rejection_time_bounds() -> list[Column]:
    return [
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
    ]
