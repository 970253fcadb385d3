"""Tests that task count, not task size, grows with the input, even with few shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, HOUR, MINUTE, to_epoch_micros, utc_date
from gaugelake.functions.payloads import serialize_reading
from gaugelake.maintenance.status_history import StatusHistory, build_status_periods
from gaugelake.models.alert_risk import examples
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.operators.scans import up_to
from gaugelake.operators.slices import SLICE_ROWS_SETTING, Slices
from gaugelake.operators.tasks import TASK_ROWS_SETTING
from gaugelake.reports.clocks import corrected_times
from gaugelake.series.faults import fleet_outages, reporting_gaps, stuck_runs
from gaugelake.series.instants import event_time_micros, select_status_severities
from gaugelake.series.level_shifts import detect_level_segments
from gaugelake.series.smoothing import decayed_average, resample
from gaugelake.series.statuses import find_alert_episodes, time_in_status
from gaugelake.session import session_defaults
from gaugelake.sources.state_table import StateTable
from gaugelake.sources.workspace import materialize
from tests.support import (
    START,
    assert_same_rows,
    device_types,
    get_physical_plan,
    collect_rows,
)
from tests.test_hot_keys import get_shuffle_rows_per_task

DEVICES, STEPS = 200, 120
NUM_READINGS = DEVICES * STEPS
SMALL_TASK_CONF = {TASK_ROWS_SETTING: "1600"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def readings(spark):
    """Build a day of readings with one hot key, and a fleet outage and upward level shift midway."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(SLICE_ROWS_SETTING, "400")
    device = F.col("id") % DEVICES
    step = F.floor(F.col("id") / DEVICES)
    half_index = F.floor(2 * step / STEPS)
    event_time = F.timestamp_micros(
        to_epoch_micros(START) + step * 5 * MINUTE + half_index * HOUR + device
    )
    df = session.range(NUM_READINGS, numPartitions=2).select(
        F.when(device < 15, "busy").otherwise(device.cast("string")).alias("device_id"),
        F.lit("co2").alias("device_type"),
        (500.0 + 300 * half_index).alias("value"),
        F.lit("ppm").alias("unit"),
        F.when(step.between(20, 29), "ALERT").otherwise("OK").alias("status"),
        event_time.alias("event_time"),
        utc_date(event_time).alias("event_date"),
    )
    return materialize(df)


@pytest.fixture(scope="module")
def daily_readings(readings):
    """Rescale event times so that every device except the hot key reports once a day."""
    elapsed = (event_time_micros() - to_epoch_micros(START)) * (DAY // (5 * MINUTE))
    event_time = F.timestamp_micros(to_epoch_micros(START) + elapsed)
    return materialize(
        readings.withColumns(
            {"event_time": event_time, "event_date": utc_date(event_time)}
        )
    )


def run_in_small_tasks(transform, df, share: int = 5) -> list[tuple]:
    """Collect ``transform(df)``, asserting each task reads under ``NUM_READINGS / share`` shuffle rows."""
    spark = df.sparkSession
    first_stage_id = spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
    with session_defaults(spark, SMALL_TASK_CONF):
        result = collect_rows(transform(df))
    assert max(get_shuffle_rows_per_task(spark, first_stage_id)) < NUM_READINGS / share
    assert result
    return result


def assert_same_in_small_tasks(transform, df) -> None:
    assert_same_rows(run_in_small_tasks(transform, df), transform(df))


def test_decayed_average_bounds_task_size(readings):
    assert_same_in_small_tasks(decayed_average, readings)


def test_decayed_average_avoids_sort_merge_join_with_previous_epoch(readings):
    expected = collect_rows(decayed_average(readings, half_life=MINUTE))
    with session_defaults(readings.sparkSession, NO_BROADCAST_CONF):
        averages_df = decayed_average(readings, half_life=MINUTE)
        assert "SortMergeJoin" not in get_physical_plan(averages_df)
        assert_same_rows(averages_df, expected)


def test_scan_of_unaggregated_rows_bounds_task_size(readings):
    def compute_running_sums(df):
        slices = Slices(
            df.select("device_id", event_time_micros(), "value"),
            ["device_id"],
            "micros",
        )
        return slices.scan(slices.rows, total=up_to(F.sum, "value")).drop("slice")

    assert_same_in_small_tasks(compute_running_sums, readings)


def test_scan_of_points_bounds_task_size_with_skewed_sort_key(readings):
    def compute_running_counts(df):
        sort_key = (
            F.when(F.col("device_id") == "busy", 0)
            .otherwise(event_time_micros())
            .alias("place")
        )
        slices = Slices(df.select("device_id", sort_key), ["device_id"], "place")
        points_df = slices.points(F.count("*").alias("copies"))
        return slices.scan(points_df, total=up_to(F.sum, "copies")).drop("slice")

    assert_same_in_small_tasks(compute_running_counts, readings)


def test_alert_risk_examples_bound_task_size(readings):
    assert_same_in_small_tasks(examples, readings)


def test_resampling_bounds_task_size(readings):
    assert_same_in_small_tasks(resample, readings)


def test_level_segments_bound_task_size(readings):
    device_types_df = device_types(readings.sparkSession)
    jittered_df = readings.withColumn(
        "value", F.col("value") + event_time_micros() % 9973 / 1000
    )
    assert_same_in_small_tasks(
        lambda df: detect_level_segments(df, device_types_df), jittered_df
    )


def test_level_segments_bound_task_size_with_one_reading_per_day(daily_readings):
    device_types_df = device_types(daily_readings.sparkSession)
    day = F.unix_date("event_date")
    short_series_df = daily_readings.withColumns(
        {
            "device_id": F.concat_ws("/", "device_id", F.floor(day / 6)),
            "value": 500.0 + 300 * (F.floor(day / 3) % 2),
        }
    )
    with session_defaults(daily_readings.sparkSession, {TASK_ROWS_SETTING: "800"}):
        actual = run_in_small_tasks(
            lambda df: detect_level_segments(df, device_types_df),
            short_series_df,
            share=20,
        )
    assert_same_rows(actual, detect_level_segments(short_series_df, device_types_df))


def test_medians_bound_task_size_with_many_groups_and_hot_key(readings):
    def compute_medians(df):
        group_key = (
            F.when(F.col("device_id") == "busy", 0)
            .otherwise(event_time_micros())
            .alias("group")
        )
        return compute_exact_percentiles(
            df.select(group_key, event_time_micros()),
            ["group"],
            "micros",
            {"median": 50},
        )

    assert_same_in_small_tasks(compute_medians, readings)


def test_stuck_runs_bound_task_size(readings):
    assert_same_in_small_tasks(stuck_runs, readings)


def test_alert_episodes_bound_task_size_with_one_episode_per_reading(readings):
    alerts_df = readings.withColumn("status", F.lit("ALERT"))
    assert_same_in_small_tasks(
        lambda df: find_alert_episodes(df, max_gap=MINUTE), alerts_df
    )


def test_status_history_merge_bounds_task_size(readings, tmp_path):
    def merge_status_history(df):
        history = StatusHistory(df.sparkSession, str(tmp_path))
        history.merge(df.filter("status = 'OK'"))
        history.merge(df)
        return history.read()

    assert_same_rows(
        run_in_small_tasks(merge_status_history, readings),
        build_status_periods(select_status_severities(readings)),
    )


def test_state_table_read_after_upsert_bounds_task_size(readings, tmp_path):
    keys_df = readings.select(F.sha1(event_time_micros().cast("string")).alias("key"))
    state = StateTable(readings.sparkSession, str(tmp_path), "key string", ["key"])
    state.upsert(0, keys_df.filter("key >= '1'"))
    state.upsert(1, keys_df.filter("key < '2'"))
    assert_same_rows(run_in_small_tasks(lambda _: state.read(), keys_df), keys_df)


def test_fleet_outages_bound_task_size(readings):
    assert_same_in_small_tasks(fleet_outages, readings)


def test_fleet_outages_bound_task_size_without_auto_broadcast(daily_readings):
    with session_defaults(daily_readings.sparkSession, NO_BROADCAST_CONF):
        assert_same_in_small_tasks(fleet_outages, daily_readings)


def test_reporting_gaps_bound_task_size(readings):
    assert_same_in_small_tasks(reporting_gaps, readings)


def test_reporting_gaps_avoid_sort_merge_join_with_typical_interval(readings):
    with session_defaults(readings.sparkSession, NO_BROADCAST_CONF):
        assert "SortMergeJoin" not in get_physical_plan(reporting_gaps(readings))


def test_time_in_status_bounds_task_size(readings):
    assert_same_in_small_tasks(time_in_status, readings)


def test_time_in_status_bounds_task_size_with_one_reading_per_day(daily_readings):
    assert_same_in_small_tasks(time_in_status, daily_readings)


def test_clock_correction_bounds_task_size(readings):
    shift = F.when(F.col("device_id") == "42", HOUR).otherwise(0)
    messages_df = readings.select(
        F.lit(0).alias("msg_partition"),
        event_time_micros().alias("msg_offset"),
        serialize_reading().alias("msg_value"),
        F.timestamp_micros(event_time_micros() + shift).alias("msg_timestamp"),
    )
    assert_same_in_small_tasks(corrected_times, messages_df)


@pytest.fixture(scope="module")
def jumping_clocks(readings):
    """Build messages in which each device's clock lag grows by an hour every ten minutes."""
    shift = HOUR * (
        1 + F.floor((event_time_micros() - to_epoch_micros(START)) / (10 * MINUTE))
    )
    return readings.select(
        F.lit(0).alias("msg_partition"),
        event_time_micros().alias("msg_offset"),
        serialize_reading().alias("msg_value"),
        F.timestamp_micros(event_time_micros() + shift).alias("msg_timestamp"),
    )


def test_clock_correction_bounds_task_size_with_many_shifts(jumping_clocks):
    corrected_rows = run_in_small_tasks(
        lambda df: corrected_times(df, min_messages=2), jumping_clocks
    )
    assert len(corrected_rows) == NUM_READINGS


def test_clock_correction_avoids_sort_merge_join_with_shifts(jumping_clocks):
    with session_defaults(jumping_clocks.sparkSession, NO_BROADCAST_CONF):
        corrected_df = corrected_times(jumping_clocks, min_messages=2)
        assert "SortMergeJoin" not in get_physical_plan(corrected_df)
        assert_same_rows(
            corrected_df.select(
                "msg_offset", F.col("corrected_time").alias("msg_timestamp")
            ),
            jumping_clocks.select("msg_offset", "msg_timestamp"),
        )
