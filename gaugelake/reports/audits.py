"""Audits for what ingest validation does not cover: units, value ranges and device registration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_finite
from gaugelake.operators.joins import join_type_attributes
from gaugelake.schema import SERIES_KEY


def find_unit_mismatches(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Summarise readings of known device types whose unit differs from the expected unit."""
    enriched = join_type_attributes(
        readings, device_types, F.col("unit").alias("expected_unit")
    )
    mismatches = enriched.filter(F.col("unit") != F.col("expected_unit"))
    return mismatches.groupBy("device_type", "unit", "expected_unit").agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def find_range_excursions(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Count readings outside the nominal range per series and day, and how many had status OK."""
    value = F.col("value")
    low = F.col("low_value")
    high = F.col("high_value")
    is_finite_value = is_finite("value")
    is_out_of_range = ~is_finite_value | ~value.between(low, high)
    daily_stats = (
        join_type_attributes(
            readings, device_types, F.col("unit").alias("expected_unit"), low, high
        )
        .filter(F.col("unit") == F.col("expected_unit"))
        .groupBy(*SERIES_KEY, "event_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(is_finite_value & (value < low)).alias("below_count"),
            F.count_if(is_finite_value & (value > high)).alias("above_count"),
            F.count_if(~is_finite_value).alias("non_finite_count"),
            F.count_if(is_out_of_range & (F.col("status") == "OK")).alias(
                "reported_ok_count"
            ),
            F.max(
                F.when(
                    is_finite_value & is_out_of_range,
                    F.greatest(low - value, value - high),
                )
            ).alias("worst_excess"),
        )
    )
    return daily_stats.filter(
        F.isnotnull("worst_excess") | (F.col("non_finite_count") > 0)
    )


def fleet_audit(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Reconcile the device registry with the lake, returning a finding for each device in either."""
    series_stats = readings.groupBy(SERIES_KEY).agg(
        F.count("*").alias("rows"), F.max("event_time").alias("last_time")
    )
    most_frequent_type = F.min(F.struct(-F.col("rows"), "device_type"))["device_type"]
    device_stats = series_stats.groupBy("device_id").agg(
        most_frequent_type.alias("reported_type"),
        F.count("*").alias("types"),
        F.sum("rows").alias("rows"),
        F.max("last_time").alias("last_time"),
    )
    registered = devices.select(
        "device_id", F.col("device_type").alias("registered_type")
    )
    has_type_conflict = (F.col("types") > 1) | (
        F.col("reported_type") != F.col("registered_type")
    )
    finding = (
        F.when(F.isnull("registered_type"), "unregistered")
        .when(F.isnull("rows"), "silent")
        .when(has_type_conflict, "type_conflict")
        .otherwise("ok")
    )
    return registered.join(device_stats, "device_id", "full").select(
        "device_id",
        "registered_type",
        "reported_type",
        F.coalesce("rows", F.lit(0)).alias("reading_count"),
        "last_time",
        finding.alias("finding"),
    )
