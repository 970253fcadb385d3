"""Tests that live view results are independent of message order, batching and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, MINUTE, utc_midnight
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.operators.tasks import TASK_ROWS_SETTING
from gaugelake.plans import catalog
from gaugelake.schema import MESSAGE_KEY, READING_COLUMNS
from gaugelake.session import RECOMMENDED_CONF, session_defaults
from gaugelake.sources.folder_table import lake_table
from gaugelake.sources.tables import read_table
from gaugelake.sources.topic import FileTopic
from gaugelake.streaming.alerts import AlertRecoveries, BaselineOutliers
from gaugelake.streaming.daily_totals import DailyTotals
from gaugelake.streaming.deduplication import DistinctReadings
from gaugelake.streaming.devices import LatestReadings, SilentDevices
from gaugelake.streaming.runner import run_queries
from gaugelake.streaming.sessions import DeviceSessions
from gaugelake.streaming.windows import RejectRateAlarm, WindowStats
from tests import support
from tests.support import at, publish_messages, message, payload, collect_rows
from tests.test_hot_keys import get_shuffle_rows_per_task

# Maps each job name to its view class and the reference tables the stream is compared against.
VIEWS = {
    "stream_dedup_readings": (DistinctReadings, []),
    "stream_window_stats": (WindowStats, []),
    "stream_reject_rate_alarm": (RejectRateAlarm, []),
    "stream_latest_state": (LatestReadings, []),
    "stream_device_sessions": (DeviceSessions, []),
    "stream_alert_recovery": (AlertRecoveries, []),
    "stream_baseline_outliers": (BaselineOutliers, ["lake_readings"]),
    "stream_silent_devices": (SilentDevices, ["devices"]),
}


@pytest.fixture
def topic(tmp_path) -> FileTopic:
    return FileTopic(f"{tmp_path}/topic", batch_limit=1)


@pytest.fixture
def after_batch(spark, topic):
    """Return a function that publishes a batch of (payload, sent_at) pairs and collects a view."""

    def process_batch(view, *messages: tuple) -> list[tuple]:
        publish_messages(
            topic.path,
            [
                message(text, offset, sent=sent_at)
                for offset, (text, sent_at) in enumerate(messages)
            ],
        )
        return collect_rows(view.catch_up(topic.read_stream(spark)))

    return process_batch


def test_daily_totals_update_incrementally_on_lake_appends(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, "lake_readings")
    lake = lake_table(spark, f"{tmp_path}/lake")
    view = DailyTotals(spark, f"{tmp_path}/view")
    for bucket in range(3):
        lake.append(
            readings_df.filter(
                F.pmod(F.xxhash64(*READING_COLUMNS), F.lit(3)) == bucket
            ),
            str(bucket),
        )
        totals_df = view.catch_up(lake.read_stream())
        support.delete_last_commit(tmp_path / "view/checkpoints/daily_totals")
    support.assert_matches_sql(
        totals_df, catalog.get_sql("stream_lake_daily_totals"), awkward_dir
    )


@pytest.mark.parametrize("kind", [DistinctReadings, AlertRecoveries, DailyTotals])
def test_small_batch_input_bytes_do_not_scale_with_history(spark, tmp_path, kind):
    def build_four_weeks_of_messages(devices: range) -> list[tuple]:
        events = [
            (device, at(days=day, seconds=device))
            for device in devices
            for day in range(28)
        ]
        payloads = [
            payload(t, device_id=str(d), status=["OK", "ALERT"][d % 2])
            for d, t in events
        ]
        return [message(text, offset) for offset, text in enumerate(payloads)]

    def measure_input_bytes(num_devices: int) -> int:
        topic = FileTopic(f"{tmp_path}/topic-{num_devices}")
        publish_messages(topic.path, build_four_weeks_of_messages(range(num_devices)))
        view = kind(spark, f"{tmp_path}/view-{num_devices}")
        stream_df = topic.read_stream(spark)
        stream_df = (
            parse_accepted_messages(stream_df) if kind is DailyTotals else stream_df
        )
        view.catch_up(stream_df)
        publish_messages(topic.path, build_four_weeks_of_messages(range(2)))
        with support.measured(spark) as metrics:
            view.catch_up(stream_df)
        return metrics["inputBytes"]

    assert 0 < measure_input_bytes(1_000) < 1.2 * measure_input_bytes(100)


def test_deduplication_writes_one_file_per_partition_for_small_batch(
    spark, tmp_path, after_batch
):
    view = DistinctReadings(spark, f"{tmp_path}/view")
    for batch in (1, 2):
        event_times = [
            at(days=second % 2, hours=batch, seconds=second) for second in range(100)
        ]
        after_batch(view, *[(payload(event_time), at()) for event_time in event_times])
        assert len(support.list_data_files(view.lake.root)) == 2 * batch


def test_deduplication_splits_hot_partition_across_tasks(spark, tmp_path, after_batch):
    view = DistinctReadings(spark, f"{tmp_path}/view")
    messages = [(payload(at(seconds=second)), at()) for second in range(8_000)]
    first_stage_id = spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
    with session_defaults(spark, {TASK_ROWS_SETTING: "500"}):
        assert len(after_batch(view, *messages, *[messages[0]] * 4_000)) == len(
            messages
        )
    assert max(get_shuffle_rows_per_task(spark, first_stage_id)) < len(messages) / 5


def test_deduplication_handles_nan_signed_zero_and_empty_batches(
    spark, tmp_path, after_batch
):
    view = DistinctReadings(spark, f"{tmp_path}/view")
    rejected = [
        (text, at()) for text in (None, "", payload(device_id=None), payload(unit=None))
    ]
    edge_cases = [
        (payload(value=value, unit=""), at()) for value in (0.0, -0.0, float("nan"))
    ]
    assert after_batch(view, *rejected) == []
    assert len(after_batch(view, *edge_cases, *edge_cases, *rejected)) == 2
    assert len(after_batch(view, *edge_cases)) == 2
    assert len(after_batch(view, *edge_cases, (payload(), at()))) == 3


def test_deduplication_does_one_state_store_lookup_per_reading(
    spark, tmp_path, after_batch, monkeypatch
):
    finished_queries = []
    monkeypatch.setattr(
        "gaugelake.streaming.live_view.run_queries",
        lambda *args: finished_queries.extend(run_queries(*args)),
    )
    messages = [(payload(at(seconds=second)), at()) for second in range(100)]
    after_batch(DistinctReadings(spark, f"{tmp_path}/view"), *messages)
    (state_operator,) = finished_queries[0].recentProgress[0].stateOperators
    assert state_operator.customMetrics["rocksdbGetCount"] == len(messages)


def test_window_stats_quarantines_late_and_future_readings(
    spark, awkward_dir, tmp_path
):
    topic = FileTopic(f"{awkward_dir}/sensor_messages.parquet")
    view = WindowStats(spark, str(tmp_path))
    view.catch_up(topic.read_stream(spark))
    readings_df = parse_accepted_messages(topic.read(spark))
    rows = collect_rows(readings_df, "event_time", "msg_timestamp", *MESSAGE_KEY)
    expected_keys = [
        tuple(key)
        for event_time, sent_at, *key in rows
        if abs(sent_at - event_time) > timedelta(hours=1)
    ]
    assert expected_keys and collect_rows(
        view.set_aside.read(), *MESSAGE_KEY
    ) == sorted(expected_keys)


def test_reject_rate_alarm_fires_immediately_and_can_be_retracted(
    spark, tmp_path, after_batch
):
    view = RejectRateAlarm(spark, f"{tmp_path}/view")
    valid, invalid = (payload(), at()), (None, at())
    with session_defaults(spark, RECOMMENDED_CONF):
        assert len(after_batch(view, valid, valid, valid, invalid, invalid)) == 4
        assert after_batch(view, *[valid] * 5) == []


def test_late_message_merges_two_sessions(spark, tmp_path, after_batch):
    view = DeviceSessions(spark, f"{tmp_path}/view")
    assert len(after_batch(view, (payload(), at()), (payload(), at(hours=12)))) == 2
    merged_sessions = after_batch(view, (payload(status="ALERT"), at(hours=6)))
    assert merged_sessions == [("a", at(), at(hours=12), 3, 1)]


def test_late_ok_reading_moves_recovery_time_earlier(spark, tmp_path, after_batch):
    view = AlertRecoveries(spark, f"{tmp_path}/view")
    alert_time = at(hours=23)
    micros_per_second = 10**6
    assert after_batch(view, (payload(alert_time, status="ALERT"), at())) == [
        ("a", alert_time, None, None)
    ]
    for delay_seconds in (6 * 3_600, 1):
        ok_time = alert_time + timedelta(seconds=delay_seconds)
        assert after_batch(view, (payload(ok_time), at())) == [
            ("a", alert_time, ok_time, delay_seconds * micros_per_second)
        ]


def test_ok_readings_are_shuffled_once(spark, tmp_path, after_batch):
    view = AlertRecoveries(spark, f"{tmp_path}/view")
    ok_messages = [(payload(device_id=str(device)), at()) for device in range(100)]
    with support.measured(spark) as metrics:
        assert after_batch(view, *ok_messages) == []
    assert metrics["shuffleWriteRecords"] == len(ok_messages)


def test_alert_burst_is_not_replicated_to_later_time_buckets(spark, tmp_path, topic):
    alerts = [payload(at(seconds=second), status="ALERT") for second in range(100)]
    payloads = [*alerts, *[payload(at(hours=hour)) for hour in range(2, 7)]]
    publish_messages(
        topic.path, [message(text, offset) for offset, text in enumerate(payloads)]
    )
    result_df = AlertRecoveries(spark, f"{tmp_path}/view").catch_up(
        topic.read_stream(spark)
    )
    with support.measured(spark) as metrics:
        assert collect_rows(result_df, "recovered_at") == [(at(hours=2),)] * len(alerts)
    assert metrics["shuffleWriteRecords"] <= len(payloads)


@pytest.mark.parametrize(
    "max_wait, slot", [(6 * HOUR, HOUR), (90 * MINUTE, 100 * MINUTE)]
)
def test_alert_recoveries_handle_duplicates_nulls_and_bucket_boundaries(
    spark, tmp_path, after_batch, max_wait, slot
):
    rng = random.Random(0)
    microsecond = timedelta(microseconds=1)
    epoch_micros = [
        30 * MINUTE * step + delta for step in range(-16, 16) for delta in (-1, 0, 1)
    ]
    event_times = [
        utc_midnight(1970, 1, 1) + micros * microsecond for micros in epoch_micros
    ]
    devices = [None, "", *map(str, range(60))]
    statuses = ["OK", "WARN", None, *["ALERT"] * 5]
    events = [
        tuple(map(rng.choice, (devices, event_times, statuses))) for _ in range(1_500)
    ]
    view = AlertRecoveries(spark, f"{tmp_path}/view", max_wait, slot)
    assert after_batch(view, (None, at()), ("", at())) == []
    for batch in (events[:900], events[600:]):
        result = after_batch(
            view, *[(payload(t, device_id=d, status=s), at()) for d, t, s in batch]
        )

    expected = []
    for device, alert_time in {
        (d, t) for d, t, status in events if d and status == "ALERT"
    }:
        delays = [
            (t - alert_time) // microsecond
            for d, t, status in events
            if (d, status) == (device, "OK")
        ]
        delay = min((delay for delay in delays if 0 < delay <= max_wait), default=None)
        expected.append(
            (device, alert_time, delay and alert_time + delay * microsecond, delay)
        )
    assert len(result) == len(expected) and set(result) == set(expected)


def test_alert_recoveries_reject_legacy_layout(spark, tmp_path):
    (tmp_path / "view/tables/alerts").mkdir(parents=True)
    with pytest.raises(ValueError, match="earlier layout"):
        AlertRecoveries(spark, f"{tmp_path}/view")


def test_rejects_tables_without_checkpoints(spark, tmp_path, after_batch):
    (tmp_path / "view/tables").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoints"):
        after_batch(LatestReadings(spark, f"{tmp_path}/view"), (payload(), at()))
