"""Tests for reports, using small synthetic datasets with hand-computed expected results."""

from gaugelake.functions.clock import HOUR
from gaugelake.reports import comparisons, messages, progress, topic
from gaugelake.schema import MESSAGE_SCHEMA, TABLE_SCHEMAS
from gaugelake.series.level_shifts import detect_level_segments
from gaugelake.series.smoothing import resample
from tests import support
from tests.support import (
    assert_same_rows,
    at,
    message,
    payload,
    reading,
    collect_rows,
    create_df,
)


def test_offset_gaps_are_detected_per_partition(spark):
    rows = [message("x", offset, 0, at(minutes=offset)) for offset in (5, 6, 10, 12)]
    gaps_df = topic.find_offset_gaps(
        create_df(spark, [*rows, message("x", 8, partition=1)], MESSAGE_SCHEMA)
    )
    assert collect_rows(gaps_df) == [
        (0, 7, 9, 3, at(minutes=6), at(minutes=10)),
        (0, 11, 11, 1, at(minutes=10), at(minutes=12)),
    ]


def test_throughput_reports_bytes_and_peak_30_second_window(spark):
    inputs = [
        ("é", 0, 0),
        (None, 0, 29),
        ("abc", 0, 30),
        ("a", 1, 3_599),
        ("a", 1, 3_600),
    ]
    rows = [
        message(text, offset, partition, at(seconds=seconds))
        for offset, (text, partition, seconds) in enumerate(inputs)
    ]
    assert_same_rows(
        topic.compute_throughput(create_df(spark, rows, MESSAGE_SCHEMA)),
        [
            (0, at(), 3, 5, 3, 2, 0.75),
            (1, at(), 1, 1, 1, 1, 0.25),
            (1, at(hours=1), 1, 1, 1, 1, 1),
        ],
    )


def test_duplicate_payload_is_reported_at_first_occurrence(spark):
    inputs = [
        ("ab", 1, 5),
        ("ab", 0, 7),
        ("ab", 1, 2),
        ("ab ", 0, 0),
        (None, 0, 0),
        (None, 0, 1),
    ]
    rows = [
        message(text, offset, partition, at(hours=hour))
        for offset, (text, partition, hour) in enumerate(inputs)
    ]
    duplicates_df = topic.find_duplicate_payloads(
        create_df(spark, rows, MESSAGE_SCHEMA)
    )
    assert collect_rows(duplicates_df) == [(1, 2, 3, 2, at(hours=2), at(hours=7), 2)]


def test_sink_lag_is_measured_from_last_committed_batch(spark):
    rows = [message("ab", n, 0, at(hours=n)) for n in range(5)] + [
        message(None, 0, partition=1)
    ]
    batches = [(0, "q", 0, 0, 3, at(), True), (1, "q", 0, 3, 5, at(), False)]
    lag_df = topic.compute_sink_lag(
        create_df(spark, rows, MESSAGE_SCHEMA),
        create_df(spark, batches, TABLE_SCHEMAS["batch_offsets"]),
    )
    assert_same_rows(
        lag_df, [("q", 0, 3, 2, 4, at(hours=3)), ("q", 1, None, 1, 0, at())]
    )


def test_batch_messages_are_counted_by_offset_range(spark):
    messages_df = support.messages(
        spark, [payload(), payload(), payload(at(days=1)), None, payload()]
    )
    batches = [(7, "q", 0, 0, 4, at(), True), (8, "q", 0, 4, 4, at(), False)]
    counts_df = topic.count_batch_messages(
        messages_df, create_df(spark, batches, TABLE_SCHEMAS["batch_offsets"])
    )
    assert_same_rows(
        counts_df, [("q", 7, True, 4, 3, 1, 2), ("q", 8, False, 0, 0, 0, 0)]
    )


def test_future_dated_reading_does_not_advance_watermark(spark):
    event_times = [at(), at(days=9), at(seconds=-30), at(seconds=-31), at(hours=-2)]
    drops_df = messages.count_watermark_drops(
        support.messages(spark, map(payload, event_times))
    )
    assert collect_rows(drops_df) == [
        (0, 30, 5, 2),
        (0, 600, 5, 1),
        (0, 3_600, 5, 1),
        (0, 86_400, 5, 0),
    ]


def create_polls_df(spark, polls):
    """Build a progress polls DataFrame from ``(run_id, hour, batch_id, input_rows, duration_ms)``."""
    rows = [
        (
            run_id,
            "q",
            "name",
            at(hours=hour),
            batch_id,
            input_rows,
            1.0,
            {"trigger_execution": duration_ms},
            None,
        )
        for run_id, hour, batch_id, input_rows, duration_ms in polls
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["progress_polls"])


def test_run_health_deduplicates_polls_of_same_batch(spark):
    polls = [
        (0, None, 99, 99),
        (1, 4, 10, 30_000),
        (2, 5, 7, 30_001),
        (3, 5, 7, 30_001),
    ]
    health_df = progress.summarise_run_health(
        create_polls_df(spark, [("r", *poll) for poll in polls])
    )
    assert collect_rows(health_df) == [
        ("q", "r", at(), at(hours=3), 2, 17, 1, 30_001, 30_001)
    ]


def test_restarts_are_classified_by_batch_id(spark):
    batch_id_by_run = {"a": 5, "b": 6, "c": None, "d": 6, "e": 0}
    polls = [
        (run_id, 2 * n, batch_id, 0, 0)
        for n, (run_id, batch_id) in enumerate(batch_id_by_run.items())
    ]
    assert collect_rows(
        progress.summarise_restarts(create_polls_df(spark, polls)),
        "run_id",
        "kind",
        "downtime_us",
    ) == [
        (run_id, kind, 2 * HOUR)
        for run_id, kind in zip("bcde", ["continued", "unknown", "redone", "reset"])
    ]


def test_level_shift_starts_new_segment_but_spike_does_not(spark):
    levels = [500, 510, 490, 700, 710, 690]
    rows = [reading("a", at(days=day), level) for day, level in enumerate(levels)] * 2
    readings_df = support.create_readings_df(
        spark, [*rows, reading("a", at(days=1), 9_999)]
    )
    assert collect_rows(
        detect_level_segments(readings_df, support.device_types(spark))
    ) == [
        ("a", "co2", at(days=start_day).date(), at(days=start_day + 2).date(), 3, level)
        for start_day, level in ((0, 500), (3, 700))
    ]


def test_resampling_interpolates_but_leaves_long_outages_empty(spark):
    points = [(0.5, 100), (2.5, 200), (2.5, 400), (9, 50)]
    resampled_df = resample(
        support.create_readings_df(
            spark, [reading("a", at(hours=hour), value) for hour, value in points]
        )
    )
    expected = [
        (at(hours=1), 150, True),
        (at(hours=2), 250, True),
        (at(hours=9), 50, False),
    ]
    assert_same_rows(
        resampled_df.select("grid_time", "value", "is_interpolated"), expected
    )


def test_distribution_shift_is_kolmogorov_smirnov_statistic(spark):
    readings_df = support.create_readings_df(
        spark, [reading(value=value) for value in (1, 2, 3, 4)]
    )
    messages_df = support.messages(
        spark, [payload(value=3), payload(value=5), payload(unit="K")]
    )
    assert_same_rows(
        comparisons.compute_distribution_shift(messages_df, readings_df),
        [("co2", 4, 2, 2.5, 4, 0.5)],
    )
