"""Tests for time series analyses, using short series with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from gaugelake.functions.clock import DAY, HOUR, utc_midnight
from gaugelake.reports.clocks import corrected_times
from gaugelake.schema import MESSAGE_SCHEMA
from gaugelake.series import (
    alerting_together,
    baselines,
    faults,
    smoothing,
    spikes,
    statuses,
)
from tests import support
from tests.support import assert_same_rows, at, message, payload, reading, collect_rows


def create_hourly_readings_df(spark, values, device_id: str = "a"):
    return support.create_readings_df(
        spark,
        [
            reading(device_id, at(hours=hour), value)
            for hour, value in enumerate(values)
        ],
    )


def test_alert_episode_spans_gap_of_exactly_six_hours(spark):
    status_by_hour = {0: "ALERT", 6: "ALERT", 12.5: "ALERT", 99: "WARN"}
    rows = [
        reading(time=at(hours=hour), status=status)
        for hour, status in status_by_hour.items()
    ]
    episodes_df = statuses.find_alert_episodes(
        support.create_readings_df(spark, [*rows, reading(value=9_999)])
    )
    assert collect_rows(
        episodes_df, "started_at", "instant_count", "peak_value", "cleared_at"
    ) == [
        (at(), 2, 500, None),
        (at(hours=12.5), 1, 500, at(hours=99)),
    ]


def test_most_severe_status_carries_over_midnight(spark):
    rows = [
        reading(time=at(hours=22), status=status) for status in ("OK", "WARN", "alert")
    ]
    daily_df = statuses.time_in_status(support.create_readings_df(spark, rows))
    assert collect_rows(daily_df, "ok_us", "warn_us", "unknown_us") == [
        (0, hours * HOUR, DAY - hours * HOUR) for hours in (2, 4)
    ]


def test_sentinel_value_has_no_effect_after_leaving_rolling_window(spark, any_slicing):
    constant_df = create_hourly_readings_df(spark, [1e12, *[0.1] * 30, 0.2], "steady")
    oscillating_df = create_hourly_readings_df(
        spark, [1e12, *[0.1, 0.3] * 15, 0.7], "swinging"
    )
    spikes_df = spikes.detect_rolling_spikes(constant_df.union(oscillating_df))
    z_score = 0.5 / (0.1 * math.sqrt(24 / 23))
    assert_same_rows(
        spikes_df, [("swinging", "co2", at(hours=31), 0.7, 24, 0.2, z_score)]
    )


def test_weights_halve_every_six_hours_and_decay_to_zero_over_decades(spark):
    points = {utc_midnight(1970, 1, 1): 1e6, at(): 100, at(hours=6): 400}
    readings_df = support.create_readings_df(
        spark, [reading("a", *point) for point in points.items()]
    )
    smoothed_df = smoothing.decayed_average(readings_df).select(
        "event_time", "smoothed_value"
    )
    assert_same_rows(smoothed_df, list(zip(points, [1e6, 100, 300])))


def test_huge_values_are_averaged_without_overflow(spark):
    rows = [
        reading(value=1e300),
        reading(value=0),
        reading(time=at(hours=6), value=-1e300),
    ]
    smoothed_df = smoothing.decayed_average(support.create_readings_df(spark, rows))
    assert_same_rows(smoothed_df.select("smoothed_value"), [(5e299,), (-2.5e299,)])


def test_sigma_clipping_stops_after_ten_iterations(spark, any_slicing):
    baselines_df = baselines.compute_sigma_clipped_baselines(
        create_hourly_readings_df(spark, [0] * 40 + [100.0**n for n in range(12)])
    )
    assert collect_rows(baselines_df, "kept_count", "dropped_count", "rounds") == [
        (42, 10, 10)
    ]


def test_sigma_clipping_weights_low_cardinality_series_by_value_counts(
    spark, any_slicing
):
    baselines_df = baselines.compute_sigma_clipped_baselines(
        create_hourly_readings_df(spark, [1] * 30 + [2] * 10 + [-999])
    )
    assert_same_rows(baselines_df, [("a", "co2", 40, 1, 1, 1.25, math.sqrt(7.5 / 39))])


def test_single_fleet_wide_alert_minute_does_not_group_devices(spark):
    alert_minutes = {str(n): [0, 100 + n, 200 + n] for n in range(80)}
    alert_minutes |= {"x": [0, 1, 2], "y": [0, 1, 2, 3, 4], "z": [0, 3, 4]}
    rows = [
        reading(device, at(minutes=n), status="ALERT")
        for device in alert_minutes
        for n in alert_minutes[device]
    ]
    groups_df = alerting_together.find_co_alerting_groups(
        support.create_readings_df(spark, rows)
    )
    singletons = [(str(n), str(n), 1, 0) for n in range(80)]
    assert_same_rows(
        groups_df, [*singletons, ("x", "x", 3, 1), ("y", "x", 3, 2), ("z", "x", 3, 1)]
    )


def test_fleet_outage_lasts_while_min_devices_are_offline(spark, any_slicing):
    offline_hours = {
        0: range(5, 20),
        1: range(10, 25),
        2: range(12, 16),
        3: range(30, 36),
    }
    rows = [
        reading(str(device), at(hours=hour))
        for device in range(20)
        for hour in range(40)
        if hour not in offline_hours.get(device, ())
    ]
    outages_df = faults.fleet_outages(
        support.create_readings_df(spark, rows), min_devices=2
    )
    assert collect_rows(outages_df) == [(at(hours=11), at(hours=16), 3, 1)]


@pytest.mark.parametrize("silent_hours", [24, 8 * 24])
def test_total_outage_of_staggered_devices_is_detected_regardless_of_duration(
    spark, silent_hours
):
    rows = [
        reading(str(device), at(hours=hour, minutes=device))
        for device in range(60)
        for hour in range(240)
        if not 20 <= hour < 20 + silent_hours
    ]
    rows += [
        reading(str(device), utc_midnight(year, 1, 1))
        for device in range(30)
        for year in (1970, 2036)
    ]
    outages_df = faults.fleet_outages(support.create_readings_df(spark, rows))
    expected_end = at(hours=20 + silent_hours, minutes=50)
    assert collect_rows(outages_df) == [(at(hours=19, minutes=9), expected_end, 60, 0)]


def test_only_messages_within_clock_shift_period_are_corrected(spark, any_slicing):
    shifts = {
        "mostly": [2] * 80 + [0] * 20,
        "half": [0] * 50 + [2] * 50,
        "twice": [-5] * 15 + [1] * 15,
    }
    events = [
        (device, at(hours=n + shift), at(hours=n))
        for device in shifts
        for n, shift in enumerate(shifts[device])
    ]
    events += [("backlog", at(seconds=n), at(hours=9)) for n in range(50)]
    rows = [
        message(payload(event_time, device_id=device), offset, sent=sent_at)
        for offset, (device, event_time, sent_at) in enumerate(events)
    ]
    corrected_df = corrected_times(support.create_df(spark, rows, MESSAGE_SCHEMA))
    expected = [
        (device, sent_at)
        for device, event_time, sent_at in events
        if device in shifts and event_time != sent_at
    ]
    assert_same_rows(corrected_df.select("device_id", "corrected_time"), expected)


def test_shifted_and_reset_clocks_are_corrected_but_delays_are_not(spark):
    times = [at(hours=hour) for hour in range(12)]
    events = [("shifted", time + timedelta(hours=2), time) for time in times]
    events += [
        ("delayed", time - timedelta(hours=n), time) for n, time in enumerate(times)
    ]
    events += [("reset", utc_midnight(1970, 1, 1), times[0])]
    rows = [
        message(payload(event_time, device_id=device), offset, sent=sent_at)
        for offset, (device, event_time, sent_at) in enumerate(events)
    ]
    corrected_df = corrected_times(support.create_df(spark, rows, MESSAGE_SCHEMA))
    assert_same_rows(
        corrected_df.select("device_id", "fault", "corrected_time"),
        [
            (device, device, sent_at)
            for device, _, sent_at in events
            if device != "delayed"
        ],
    )
