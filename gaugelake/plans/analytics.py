"""Exact (non-approximate) analytics jobs over the readings in the lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.clock import utc_midnight
from gaugelake.reports import summaries
from gaugelake.series import (
    alerting_together,
    baselines,
    calibration,
    faults,
    level_shifts,
    smoothing,
    spikes,
    statuses,
)
from gaugelake.sources.tables import read_table, read_tables, write_and_reload
from gaugelake.sources.workspace import new_scratch_path

PLAUSIBLE_TIME_RANGE = utc_midnight(2026, 1, 1), utc_midnight(2027, 1, 1)


def hourly_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly statistics per device and return the resulting table."""
    rollup = summaries.compute_hourly_rollup(
        read_table(spark, data_dir, "lake_readings")
    )
    return write_and_reload(rollup, new_scratch_path(spark, "hourly-rollup"))


def daily_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings, statuses and devices by day and type, with subtotals and a total."""
    return summaries.summarise_statuses(read_table(spark, data_dir, "lake_readings"))


def top_alerting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by alert count for each day and device type."""
    return summaries.get_top_alerting_devices(
        read_table(spark, data_dir, "lake_readings")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes, with their start, end, peak and recovery."""
    return statuses.find_alert_episodes(read_table(spark, data_dir, "lake_readings"))


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each status per device and day."""
    return statuses.time_in_status(read_table(spark, data_dir, "lake_readings"))


def alert_together_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that repeatedly alert in the same minute."""
    return alerting_together.find_co_alerting_pairs(
        read_table(spark, data_dir, "lake_readings")
    )


def alert_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of co-alerting devices."""
    return alerting_together.find_co_alerting_groups(
        read_table(spark, data_dir, "lake_readings")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: gaps much longer than the device's usual reporting interval."""
    return faults.reporting_gaps(read_table(spark, data_dir, "lake_readings"))


def fleet_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when more than twice the usual number of devices were not reporting."""
    return faults.fleet_outages(read_table(spark, data_dir, "lake_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that reported a constant value for hours."""
    return faults.stuck_runs(read_table(spark, data_dir, "lake_readings"))


def device_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's drift per day within ``PLAUSIBLE_TIME_RANGE``."""
    return faults.compute_drift_trends(
        read_table(spark, data_dir, "lake_readings"), *PLAUSIBLE_TIME_RANGE
    )


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers relative to their device's trailing 24-hour window."""
    return spikes.detect_rolling_spikes(read_table(spark, data_dir, "lake_readings"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a common hourly grid, leaving long outages unfilled."""
    return smoothing.resample(read_table(spark, data_dir, "lake_readings"))


def decayed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every series using an exponentially weighted average with a six-hour half-life."""
    return smoothing.decayed_average(read_table(spark, data_dir, "lake_readings"))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline level and spread, removing outliers by sigma clipping."""
    return baselines.compute_sigma_clipped_baselines(
        read_table(spark, data_dir, "lake_readings")
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's history at sustained level shifts."""
    readings, device_types = read_tables(
        spark, data_dir, "lake_readings", "device_types"
    )
    return level_shifts.detect_level_segments(readings, device_types)


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's calibration offset relative to other sensors of the same type."""
    return calibration.estimate_calibration_offsets(
        read_table(spark, data_dir, "lake_readings")
    )
