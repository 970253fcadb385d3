"""Tests that generated readings are valid, uniformly distributed and deterministic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from gaugelake.operators.generation import (
    fleet_readings,
    join_value_ranges,
    build_default_device_types,
    generate_devices,
)
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.validation import strict_verdicts
from gaugelake.schema import MESSAGE_KEY, STATUSES
from gaugelake.sources.topic import FileTopic
from gaugelake.streaming.feed import Feed
from gaugelake.streaming.runner import Schedule
from tests import support
from tests.support import DEVICE_TYPES, START, at, collect_rows, wait_until


def assert_uniform(counts: Counter, num_categories: int) -> None:
    """Assert that each category's proportion is within five standard errors of uniform."""
    total = counts.total()
    expected = 1 / num_categories
    tolerance = 5 * math.sqrt(expected * (1 - expected) / total)
    proportions = [count / total for count in counts.values()]
    assert proportions == pytest.approx([expected] * num_categories, abs=tolerance)


def test_default_fleet_has_one_device_per_type(spark):
    assert collect_rows(generate_devices(spark)) == [
        (f"sensor_00{number}", device_type)
        for number, (device_type, *_) in enumerate(DEVICE_TYPES, 1)
    ]
    support.assert_same_rows(build_default_device_types(spark), DEVICE_TYPES)


def test_values_are_uniform_and_independent_of_status(spark):
    readings_pdf = fleet_readings(
        generate_devices(spark, 10), build_default_device_types(spark), 12_000, START
    ).toPandas()
    assert not readings_pdf.isna().any(axis=None)
    assert set(readings_pdf.groupby("device_id")["event_time"].nunique()) == {12_000}
    assert_uniform(Counter(readings_pdf["status"]), len(STATUSES))
    for device_type, unit, low, high, decimals in DEVICE_TYPES:
        type_pdf = readings_pdf[readings_pdf["device_type"] == device_type]
        values, tolerance = type_pdf["value"], 5 / math.sqrt(len(type_pdf))
        assert set(type_pdf["unit"]) == {unit} and (values.min(), values.max()) == (
            low,
            high,
        )
        assert all(value == round(value, decimals) for value in set(values))
        assert values.mean() == pytest.approx(
            (low + high) / 2, abs=tolerance * values.std()
        )
        assert abs(np.corrcoef(values, type_pdf["status"] == "ALERT")[0, 1]) < tolerance


def test_generation_is_deterministic_per_seed_and_skips_unknown_types(spark):
    fleet_df = support.devices(spark, [("", "co2"), ("é", "sound"), ("b", "CO2")])
    device_types_df = support.device_types(spark)
    baseline_rows = collect_rows(fleet_readings(fleet_df, device_types_df, 3, START))
    assert [row[:2] for row in baseline_rows] == [
        (d, at(minutes=n)) for d in ("", "é") for n in range(3)
    ]
    assert (
        collect_rows(fleet_readings(fleet_df.repartition(5), device_types_df, 3, START))
        == baseline_rows
    )
    assert (
        collect_rows(fleet_readings(fleet_df, device_types_df, 3, START, seed=1))
        != baseline_rows
    )


def test_values_stay_in_range_when_bounds_have_extra_decimals(spark):
    device_types_df = support.device_types(spark, [("co2", "ppm", 0.07, 0.095, 2)])
    readings_df = fleet_readings(
        support.devices(spark, [("a", "co2")]), device_types_df, 100, START
    )
    assert set(collect_rows(readings_df, "value")) == {(0.07,), (0.08,), (0.09,)}


def test_feed_is_valid_and_deterministic_across_batch_sizes_and_restarts(
    spark, tmp_path
):
    fleet_df = join_value_ranges(
        generate_devices(spark, 7), build_default_device_types(spark)
    )
    single_run_topic = FileTopic(f"{tmp_path}/whole")
    resumed_topic = FileTopic(f"{tmp_path}/pieces")
    feed = Feed(START, rows_per_batch=5_000, total=1_500)
    feed.publish(fleet_df, single_run_topic, f"{tmp_path}/whole-place", Schedule())
    reconfigured_feed = replace(feed, start=at(days=9), seed=4)
    for feed_run in (Feed(START, rows_per_batch=600, total=600), reconfigured_feed):
        feed_run.publish(
            fleet_df.repartition(3),
            resumed_topic,
            f"{tmp_path}/pieces-place",
            Schedule(),
        )

    messages_df = single_run_topic.read(spark)
    columns = [*MESSAGE_KEY, "msg_key", "msg_value"]
    assert collect_rows(resumed_topic.read(spark), *columns) == collect_rows(
        messages_df, *columns
    )
    assert set(collect_rows(strict_verdicts(messages_df), "errors")) == {("",)}
    event_times, device_ids = zip(
        *collect_rows(parse_accepted_messages(messages_df), "event_time", "device_id")
    )
    assert sorted(event_times) == [at(milliseconds=n) for n in range(1_500)]
    assert_uniform(Counter(device_ids), 7)


def test_unbounded_feed_runs_until_stopped(spark, tmp_path):
    fleet_df = join_value_ranges(
        generate_devices(spark), build_default_device_types(spark)
    )
    topic = FileTopic(f"{tmp_path}/topic")
    schedule = Schedule("100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            Feed(START, 10).publish, fleet_df, topic, f"{tmp_path}/place", schedule
        )
        try:
            wait_until(lambda: future.done() or (tmp_path / "place/commits/2").exists())
        finally:
            schedule.stop.set()
        future.result()
    event_times = sorted(
        collect_rows(parse_accepted_messages(topic.read(spark)), "event_time")
    )
    assert len(event_times) >= 30 and event_times == [
        (at(milliseconds=n),) for n in range(len(event_times))
    ]


def test_feed_rejects_empty_fleet(spark):
    with pytest.raises(ValueError, match="no device"):
        Feed(START, 10).stream(
            join_value_ranges(
                generate_devices(spark, 0), build_default_device_types(spark)
            )
        )
