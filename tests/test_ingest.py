"""Tests for the ingest service using real streaming queries. Malformed payloads are synthetic."""

import logging
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from gaugelake.maintenance.orphans import quarantine_orphan_files
from gaugelake.schema import DEAD_LETTER_QUERY, LAKE_QUERY
from gaugelake.session import session_defaults
from gaugelake.sources.folder_table import lake_table
from gaugelake.sources.topic import FileTopic, StartPosition
from gaugelake.streaming.ingest import IngestService
from gaugelake.streaming.progress import format_progress
from gaugelake.streaming.settings import IngestSettings, SettingsError
from tests.support import (
    START,
    at,
    list_data_files,
    publish_messages,
    delete_last_commit,
    message,
    payload,
    collect_rows,
    wait_until,
)


@pytest.fixture
def settings(tmp_path) -> IngestSettings:
    (tmp_path / "topic").mkdir()
    return IngestSettings.under(
        str(tmp_path), f"{tmp_path}/topic", starting_offsets="earliest"
    )


def publish_numbered_messages(
    settings: IngestSettings, number: int, partition: int = 0
) -> None:
    """Publish one file with a valid and an invalid message, both tagged with ``number``."""
    payloads = [payload(device_id=str(number)), str(number)]
    publish_messages(
        settings.source,
        [message(text, 2 * number + i, partition) for i, text in enumerate(payloads)],
    )


def drain_ingest(spark, settings: IngestSettings, **options) -> IngestService:
    ingest = IngestService(spark, settings, clock=F.lit(START))
    ingest.run(drain=True, **options)
    return ingest


def get_stored_numbers(ingest: IngestService) -> tuple[list[int], list[int]]:
    sink_dfs = ingest.lake.read().select(
        "device_id"
    ), ingest.dead_letters.read().select("raw_json")
    return tuple(
        sorted(int(number) for (number,) in collect_rows(df)) for df in sink_dfs
    )


def test_late_and_duplicate_readings_are_partitioned_by_event_date(spark, settings):
    late_payload = payload(at(days=-30), device_type="sound")
    payloads = [payload(), payload(), None, b"\xff!", late_payload]
    publish_messages(
        settings.source, [message(text, offset) for offset, text in enumerate(payloads)]
    )
    ingest = drain_ingest(spark, settings)
    assert collect_rows(ingest.stored_counts()) == [
        (DEAD_LETTER_QUERY, "*", 2),
        (LAKE_QUERY, "event_date=2026-02-08/device_type=sound", 1),
        (LAKE_QUERY, "event_date=2026-03-10/device_type=co2", 2),
    ]
    files = [
        *list_data_files(settings.lake_path),
        *list_data_files(settings.dead_letter_path),
    ]
    assert sorted(str(Path(file).parent) for file in files) == [
        "event_date=2026-02-08/device_type=sound",
        "event_date=2026-03-10/device_type=co2",
        "rejected_date=2026-03-10",
    ]
    assert set(collect_rows(ingest.dead_letters.read(), "raw_json")) == {
        (None,),
        ("\ufffd!",),
    }


@pytest.mark.parametrize(
    "setting", [{"advisoryPartitionSizeInBytes": "1k"}, {"enabled": "false"}], ids=str
)
def test_hot_partition_is_written_by_multiple_tasks(spark, settings, setting):
    for _ in range(4):
        publish_messages(
            settings.source, [message(payload(at(seconds=n)), n) for n in range(2_000)]
        )
    with session_defaults(
        spark, {f"spark.sql.adaptive.{key}": setting[key] for key in setting}
    ):
        lake = drain_ingest(spark, settings).lake
    assert collect_rows(lake.row_counts(), "row_count") == [(8_000,)]
    assert len(list_data_files(lake.root)) == 4


def test_restart_processes_only_new_messages(spark, settings):
    for number in range(2):
        publish_numbered_messages(settings, number)
        drain_ingest(spark, settings)
    files = list_data_files(settings.lake_path)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([0, 1], [0, 1])
    assert list_data_files(settings.lake_path) == files


def test_uncommitted_batch_is_replayed_without_duplicates(spark, settings):
    publish_numbered_messages(settings, 0)
    drain_ingest(spark, settings)
    delete_last_commit(settings.lake_checkpoint)
    delete_last_commit(settings.dead_letter_checkpoint)
    # Simulate the lake query crashing earlier: files written, but not yet in the sink metadata log.
    for entry in Path(settings.lake_path, "_spark_metadata").iterdir():
        entry.unlink()
    publish_numbered_messages(settings, 1)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([0, 1], [0, 1])


def test_rejects_mismatched_output_and_checkpoint(spark, settings, tmp_path):
    publish_numbered_messages(settings, 0)
    drain_ingest(spark, settings)
    with pytest.raises(ValueError, match="already written"):
        drain_ingest(
            spark, replace(settings, dead_letter_checkpoint=f"{tmp_path}/fresh")
        )
    with pytest.raises(ValueError, match="is in use"):
        drain_ingest(spark, replace(settings, lake_path=f"{tmp_path}/elsewhere"))
    assert not spark.streams.active and not (tmp_path / "fresh").exists()


def test_latest_offsets_skip_backlog_only_on_first_start(spark, settings):
    settings = replace(settings, starting_offsets="latest")
    publish_numbered_messages(settings, 5)
    drain_ingest(spark, settings)
    publish_numbered_messages(settings, 6)
    publish_numbered_messages(settings, 1, partition=1)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([1, 6], [1, 6])


def test_queries_share_starting_offsets_when_one_starts_later(spark, settings):
    settings = replace(settings, starting_offsets="latest")
    publish_numbered_messages(settings, 0)
    IngestService(spark, settings).run_alone(LAKE_QUERY, drain=True)
    publish_numbered_messages(settings, 1)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([1], [1])


def test_prepare_resolves_latest_offsets_once_and_persists_them(
    spark, settings, monkeypatch
):
    settings = replace(settings, starting_offsets="latest")
    end_offsets = [StartPosition({0: 2})]
    monkeypatch.setattr(FileTopic, "end", lambda *_: end_offsets.pop())
    IngestService(spark, settings).prepare()
    for number in range(3):
        publish_numbered_messages(settings, number)
    ingest = drain_ingest(spark, settings)
    assert list(ingest.saved_starts().values()) == [StartPosition({0: 2})] * 2
    assert get_stored_numbers(ingest) == ([1, 2], [1, 2])


@pytest.mark.parametrize("fault", ["no source", "unreadable source"])
def test_failed_first_start_does_not_persist_offsets(
    spark, settings, tmp_path, monkeypatch, fault
):
    if fault == "unreadable source":
        (tmp_path / "wrong").mkdir()
        (tmp_path / "wrong/file.parquet").write_text("spoilt on purpose for this test")
    monkeypatch.setattr(FileTopic, "end", lambda *_: StartPosition({0: 99}))
    with pytest.raises(PySparkException):
        drain_ingest(
            spark,
            replace(settings, source=f"{tmp_path}/wrong", starting_offsets="latest"),
        )
    publish_numbered_messages(settings, 0)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([0], [0])


def test_orphan_cleanup_skips_committed_and_in_flight_files(spark, settings, tmp_path):
    def create_orphan_file(name: str) -> None:
        file = Path(settings.lake_path, min(committed_files))
        shutil.copy(file, file.with_name(f"{name} +%.parquet"))

    publish_numbered_messages(settings, 0)
    committed_files = list_data_files(drain_ingest(spark, settings).lake.root)
    create_orphan_file("crashed")
    for number in range(1, 12):
        publish_numbered_messages(settings, number)
    lake = drain_ingest(spark, replace(settings, batch_limit=1)).lake
    create_orphan_file("running")
    quarantine = lake_table(spark, f"{tmp_path}/quarantine")
    assert [
        quarantine_orphan_files(lake, quarantine),
        quarantine_orphan_files(lake, quarantine),
    ] == [1, 0]
    assert [Path(file).name for file in list_data_files(quarantine.root)] == [
        "crashed +%.parquet"
    ]
    assert (
        quarantine_orphan_files(lake, quarantine, longest_batch=0) == 1
        and lake.read_all_files().count() == 12
    )
    publish_numbered_messages(settings, 12)
    assert get_stored_numbers(drain_ingest(spark, settings))[0] == list(range(13))


def test_starting_offsets_are_persisted_per_query(spark, settings):
    for number in range(3):
        publish_numbered_messages(settings, number)
    drain_ingest(
        spark,
        settings,
        starts={
            LAKE_QUERY: StartPosition({0: 2}),
            DEAD_LETTER_QUERY: StartPosition({0: 8}),
        },
    )
    for number in (3, 4):
        publish_numbered_messages(settings, number)
    assert get_stored_numbers(drain_ingest(spark, settings)) == ([1, 2, 3, 4], [4])


def test_dead_letter_records_partition_offset_and_first_failed_rule(spark, settings):
    payloads = [payload(), payload(unit="K", status="?"), payload(battery=1)]
    publish_messages(
        settings.source,
        [message(text, 10 + i, partition=2) for i, text in enumerate(payloads)],
    )
    ingest = drain_ingest(spark, replace(settings, rules="strict"))
    dead_letters_df = ingest.dead_letters.read()
    assert collect_rows(
        dead_letters_df, "reason", "msg_partition", "msg_offset", "raw_json"
    ) == [
        ("key_set", 2, 12, payloads[2]),
        ("unit", 2, 11, payloads[1]),
    ]
    assert ingest.lake.read().count() == 1


def test_malformed_optional_field_routes_message_to_dead_letters_only(spark, settings):
    malformed_payload = payload(firmware="4.1", battery=9).replace('4.1"', "4.1\n")
    publish_messages(
        settings.source,
        [message(malformed_payload, 0), message(payload(firmware="4.2"), 1)],
    )
    stored_df = drain_ingest(
        spark, replace(settings, optional_fields=True)
    ).stored_rows()
    assert collect_rows(stored_df, "firmware", "raw_json") == [
        ("4.2", None),
        (None, malformed_payload),
    ]


def test_each_batch_is_recorded_once_regardless_of_progress_retention(
    spark, settings, tmp_path
):
    settings = replace(settings, batch_limit=1, progress_path=f"{tmp_path}/progress")
    with session_defaults(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        for number in range(4):
            publish_numbered_messages(settings, number)
        drain_ingest(spark, settings)
        delete_last_commit(settings.lake_checkpoint)
        publish_messages(settings.source, [message(payload(), 99)])
        progress = drain_ingest(spark, settings).progress
    totals = collect_rows(
        progress.totals(), "query_name", "input_rows", "written_rows", "batch_count"
    )
    assert totals == [(DEAD_LETTER_QUERY, 9, 4, 5), (LAKE_QUERY, 9, 5, 5)]
    assert min(collect_rows(progress.read(), "duration_ms")) > (0,)


def test_missing_progress_records_are_backfilled_on_restart(spark, settings, tmp_path):
    for number in range(3):
        publish_numbered_messages(settings, number)
    drain_ingest(spark, replace(settings, batch_limit=2))
    progress = drain_ingest(
        spark, replace(settings, progress_path=f"{tmp_path}/progress")
    ).progress
    records = collect_rows(progress.read(), "batch_id", "input_rows", "written_rows")
    assert records == [(0, 4, 2), (0, 4, 2), (1, 2, 1), (1, 2, 1)]
    assert progress.read().dropna(subset=["started_at", "duration_ms"]).count() == 4


@pytest.mark.parametrize("ended_by", ["request", "one query"])
def test_service_stops_and_logs_both_queries(spark, settings, caplog, ended_by):
    caplog.set_level(logging.INFO, "gaugelake")
    ingest = IngestService(
        spark, replace(settings, trigger_interval="100 milliseconds")
    )
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(ingest.run, stop=stop_event)
        try:
            wait_until(lambda: len(spark.streams.active) == 2)
            publish_numbered_messages(settings, 0)
            checkpoints = settings.lake_checkpoint, settings.dead_letter_checkpoint
            wait_until(
                lambda: all(
                    Path(checkpoint, "commits/0").exists() for checkpoint in checkpoints
                )
            )
            trigger_shutdown = (
                stop_event.set
                if ended_by == "request"
                else spark.streams.active[0].stop
            )
            trigger_shutdown()
            future.result(timeout=60)
        finally:
            stop_event.set()
    assert not spark.streams.active
    assert get_stored_numbers(ingest) == ([0], [0])
    assert (
        f"[{LAKE_QUERY}] " in caplog.text and f"[{DEAD_LETTER_QUERY}] " in caplog.text
    )


def test_query_failure_stops_other_query_and_propagates(spark, settings):
    publish_numbered_messages(settings, 0)
    failing_clock = F.raise_error("no clock").cast("timestamp")
    with pytest.raises(StreamingQueryException, match="no clock"):
        IngestService(spark, settings, failing_clock).run()
    assert not spark.streams.active


@pytest.mark.parametrize(
    "fault",
    [{"topic": ""}, {"source": "kafka://made-up:9092"}, {"lake_path": "s3a://A_/lake"}],
)
def test_rejects_invalid_settings_before_writing(spark, settings, tmp_path, fault):
    with pytest.raises(SettingsError):
        IngestService(spark, replace(settings, **fault))
    assert [path.name for path in tmp_path.iterdir()] == ["topic"]


@pytest.mark.parametrize(
    "report, status, line",
    [
        (
            (3, 12, 0.4, {"triggerExecution": 95}),
            {},
            "batch=3 rows=12 input/s=0.40 duration_ms=95",
        ),
        (
            (0, None, float("nan"), {}),
            {},
            "batch=0 rows=0 input/s=0.00 duration_ms=n/a",
        ),
        (None, {"message": "Initializing sources"}, "Initializing sources"),
        (None, {}, "waiting for first batch"),
    ],
)
def test_format_progress(report, status, line):
    field_names = "batchId", "numInputRows", "inputRowsPerSecond", "durationMs"
    progress = report and SimpleNamespace(**dict(zip(field_names, report)))
    query = SimpleNamespace(name="q", lastProgress=progress, status=status)
    assert format_progress(query) == f"[q] {line}"
