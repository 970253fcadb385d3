"""Streaming view jobs. Each runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans.inputs import read_message_stream, create_lake_copy
from gaugelake.sources.tables import read_table
from gaugelake.sources.workspace import new_scratch_path
from gaugelake.streaming.alerts import AlertRecoveries, BaselineOutliers
from gaugelake.streaming.daily_totals import DailyTotals
from gaugelake.streaming.deduplication import DistinctReadings
from gaugelake.streaming.devices import LatestReadings, SilentDevices
from gaugelake.streaming.sessions import DeviceSessions
from gaugelake.streaming.windows import RejectRateAlarm, WindowStats


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated readings into a lake."""
    view = DistinctReadings(spark, new_scratch_path(spark, "distinct-readings"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute window statistics per device type, excluding late readings."""
    view = WindowStats(spark, new_scratch_path(spark, "window-stats"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_reject_rate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which the message reject rate exceeded 20%."""
    view = RejectRateAlarm(spark, new_scratch_path(spark, "reject-rate"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    view = LatestReadings(spark, new_scratch_path(spark, "latest-readings"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions of continuous activity."""
    view = DeviceSessions(spark, new_scratch_path(spark, "sessions"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the OK reading that resolved it within six hours, if any."""
    view = AlertRecoveries(spark, new_scratch_path(spark, "alert-recoveries"))
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incoming readings that are outliers against their device's baseline in the lake."""
    history = read_table(spark, data_dir, "lake_readings")
    view = BaselineOutliers(spark, new_scratch_path(spark, "outliers"), history)
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered devices with no accepted readings for twelve hours."""
    devices = read_table(spark, data_dir, "devices")
    view = SilentDevices(spark, new_scratch_path(spark, "silent-devices"), devices)
    return view.catch_up(read_message_stream(spark, data_dir))


def stream_lake_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per device type, using the lake as a streaming source."""
    view = DailyTotals(spark, new_scratch_path(spark, "daily-totals"))
    return view.catch_up(create_lake_copy(spark, data_dir).read_stream())
