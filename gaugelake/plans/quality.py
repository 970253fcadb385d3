"""Data quality checks on incoming messages and stored readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import validation
from gaugelake.plans.inputs import (
    read_dead_letters_for_parsing,
    read_messages_for_parsing,
)
from gaugelake.reports import audits, clocks, comparisons, dead_letters, messages
from gaugelake.sources.tables import read_table, read_tables


def ingest_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message passes ingest validation and which fields failed, if any."""
    return validation.ingest_verdicts(read_messages_for_parsing(spark, data_dir))


def validate_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's typed fields and its violations of the parsed-record rules."""
    return validation.parsed_verdicts(read_messages_for_parsing(spark, data_dir))


def validate_strict_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's strict rule violations, including key and JSON type checks."""
    return validation.strict_verdicts(read_messages_for_parsing(spark, data_dir))


def payload_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and extra payload keys for each message that has any."""
    return validation.key_differences(read_messages_for_parsing(spark, data_dir))


def timestamp_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each message's timestamp parses and whether it is ISO 8601 with a time zone."""
    return validation.validate_timestamps(read_messages_for_parsing(spark, data_dir))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily pass counts across rule sets to show the impact of stricter validation."""
    return messages.compare_rule_sets(read_messages_for_parsing(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload keys and JSON types, and when each first appeared."""
    return messages.summarise_schema_drift(read_messages_for_parsing(spark, data_dir))


def device_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected messages, unit mismatches, duplicates and clock offset per device."""
    return messages.build_device_scorecard(read_messages_for_parsing(spark, data_dir))


def clock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corrected event times for readings from a shifted or reset device clock."""
    return clocks.corrected_times(read_messages_for_parsing(spark, data_dir))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dead letters by rejection date and failed fields."""
    return dead_letters.triage_dead_letters(
        read_dead_letters_for_parsing(spark, data_dir)
    )


def dead_letter_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by recurring payload pattern, so each producer bug appears as one row."""
    return dead_letters.summarise_payload_patterns(
        read_dead_letters_for_parsing(spark, data_dir)
    )


def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit mismatches in the lake, with reading and device counts."""
    return audits.find_unit_mismatches(
        *read_tables(spark, data_dir, "lake_readings", "device_types")
    )


def range_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a device reported values outside its type's nominal range."""
    return audits.find_range_excursions(
        *read_tables(spark, data_dir, "lake_readings", "device_types")
    )


def fleet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices that have no readings, are unregistered or have conflicting types."""
    return audits.fleet_audit(*read_tables(spark, data_dir, "lake_readings", "devices"))


def value_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift between incoming and stored values per device type."""
    lake_readings = read_table(spark, data_dir, "lake_readings")
    return comparisons.compute_distribution_shift(
        read_messages_for_parsing(spark, data_dir), lake_readings
    )
