"""Tests that lake maintenance rewrites only affected data and is safe to rerun after interruption.

The malformed payloads are synthetic test data.
"""

import random
import re
import shutil
from datetime import date
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_midnight
from gaugelake.maintenance import deduplication, retention, units
from gaugelake.maintenance.backfill import backfill
from gaugelake.maintenance.compaction import compact, build_compaction_report
from gaugelake.maintenance.migration import migrate, classify_migration_rows
from gaugelake.maintenance.promotion import promote
from gaugelake.maintenance.refiling import fix_date_partitions
from gaugelake.maintenance.replay import replay
from gaugelake.maintenance.status_history import StatusHistory
from gaugelake.maintenance.unregistered import build_removal_report, remove_unregistered
from gaugelake.maintenance.upsert import find_changed_partitions, upsert
from gaugelake.schema import LAKE_SCHEMA, MESSAGE_SCHEMA, STATUSES
from gaugelake.sources.folder_table import (
    PartitionedTable,
    dead_letter_table,
    lake_table,
)
from tests import support
from tests.support import (
    START,
    assert_same_rows,
    at,
    list_data_files,
    message,
    payload,
    reading,
    collect_rows,
)

OLD = reading(time=at(days=-5))
NEW = reading(time=at(days=1))


@pytest.fixture
def lake(spark, tmp_path) -> PartitionedTable:
    return lake_table(spark, f"{tmp_path}/lake")


@pytest.fixture
def rejects(spark, tmp_path) -> PartitionedTable:
    return dead_letter_table(spark, f"{tmp_path}/rejects")


def list_partition_files(lake: PartitionedTable, row: tuple) -> dict[str, int]:
    return {
        file: mtime
        for file, mtime in list_data_files(lake.root).items()
        if str(row[-1]) in file
    }


def test_compaction_rewrites_only_fragmented_partitions(spark, lake, is_stopped):
    for batch_id in range(3):
        lake.append(
            support.create_readings_df(spark, [OLD, OLD] if batch_id else [OLD, NEW]),
            str(batch_id),
        )
    unchanged_files = list_partition_files(lake, NEW)
    report_df = build_compaction_report(lake, compact(lake))
    assert collect_rows(report_df, "row_count", "files_before", "files_after") == [
        (1, 1, 1),
        (5, 3, 1),
    ]

    lake.append(support.create_readings_df(spark, [OLD]), "more")
    assert is_stopped(partial(compact, lake), 2)
    compact(lake)
    assert_same_rows(lake.read(), [OLD] * 6 + [NEW])
    assert (
        len(list_data_files(lake.root)) == 2
        and list_partition_files(lake, NEW) == unchanged_files
    )


def test_compaction_splits_large_partition_of_identical_rows_only_once(spark, lake):
    for batch_id in range(6):
        lake.append(support.create_readings_df(spark, [OLD] * 500), str(batch_id))
    compact(lake, target_bytes=compact(lake, target_bytes=1).first()["bytes"] // 2)
    row_counts = [
        count
        for _, count in collect_rows(lake.read().groupBy("_metadata.file_name").count())
    ]
    assert len(row_counts) == 2 and sum(row_counts) == 3_000 and min(row_counts) > 1_200

    lake.append(support.create_readings_df(spark, [OLD]), "late")
    files = list_data_files(lake.root)
    compact(lake, target_bytes=compact(lake, target_bytes=1).first()["bytes"] // 2 + 1)
    assert list_data_files(lake.root) == files


@pytest.mark.parametrize("trust_folders", [False, True])
def test_upsert_keeps_latest_version_and_skips_unchanged_partitions(
    spark, lake, is_stopped, trust_folders
):
    lake.create(
        support.create_readings_df(
            spark, [OLD, reading(), reading(value=1), *[reading("b")] * 2]
        )
    )
    unchanged_files = list_partition_files(lake, OLD)
    messages = [
        message(payload(value=2), offset=9, partition=0, sent=at(hours=1)),
        message(payload(value=3), offset=1, partition=1, sent=at(hours=1)),
        message(payload(value=4), offset=10, partition=2),
        message(payload(value=5, status="?"), offset=11, sent=at(hours=2)),
        message(payload(at(days=-5)), offset=12),
        message(payload(at(days=1)), offset=13),
    ]
    run_upsert = partial(
        upsert, lake, support.create_df(spark, messages, MESSAGE_SCHEMA), trust_folders
    )
    assert is_stopped(run_upsert, 2)
    assert run_upsert() == []
    assert_same_rows(
        lake.read(), [OLD, NEW, reading(value=3), reading("b"), reading("b")]
    )
    assert list_partition_files(lake, OLD) == unchanged_files


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_expired_days_are_summarised_exactly_once(
    spark, tmp_path, lake, is_stopped, moves
):
    lake.create(
        support.create_readings_df(
            spark, [OLD, reading(time=at(days=-5), value=float("nan")), NEW]
        )
    )
    recent_files = list_partition_files(lake, NEW)
    summary_table = retention.get_summary_table(spark, f"{tmp_path}/summaries")
    run_retention = partial(retention.expire, lake, summary_table, date(2026, 3, 11))
    assert is_stopped(run_retention, moves)
    run_retention()
    lake.append(
        support.create_readings_df(spark, [reading(time=at(days=-5), value=700)]),
        "late",
    )
    assert len(run_retention()) == 1 and run_retention() == []
    history_df = retention.read_daily_history(lake, summary_table)
    daily_stats = collect_rows(
        history_df, "tier", "reading_count", "max_value", "mean_value"
    )
    assert daily_stats == [("raw", 1, 500, 500), ("summary", 3, 700, 600)]
    assert list_data_files(lake.root) == recent_files


def test_deleting_retired_files_frees_space_without_causing_duplicates(
    spark, tmp_path, lake
):
    readings_df = support.create_readings_df(
        spark, [reading(str(n), at(days=-5), n) for n in range(20_000)] + [NEW]
    )
    lake.append(readings_df, "load")
    summary_table = retention.get_summary_table(spark, f"{tmp_path}/summaries")
    _, bytes_before = lake.root.usage()
    retention.expire(lake, summary_table, date(2026, 3, 11))
    shutil.rmtree(tmp_path / "lake/_retired")
    assert lake.root.usage()[1] < bytes_before / 20
    assert not lake.append(readings_df, "load") and not retention.expire(
        lake, summary_table, date(2026, 3, 11)
    )
    assert summary_table.read().count() == 20_000


def test_unregistered_device_readings_are_quarantined_exactly_once(
    spark, tmp_path, lake, is_stopped
):
    unregistered_rows = [reading("A"), reading("A"), reading("a ", at(days=1))]
    lake.create(support.create_readings_df(spark, [OLD, reading(), *unregistered_rows]))
    unchanged_files = list_partition_files(lake, OLD)
    quarantine = lake_table(spark, f"{tmp_path}/quarantine")
    devices_df = support.devices(spark, [("a", "sound")])
    run_removal = partial(remove_unregistered, lake, devices_df, quarantine)
    assert is_stopped(run_removal, 2)
    assert run_removal() == []
    assert_same_rows(quarantine.read(), unregistered_rows)
    report_df = build_removal_report(lake, quarantine)
    counts = collect_rows(report_df, "kept_rows", "removed_rows", "removed_devices")
    assert counts == [(0, 1, 1), (1, 0, 0), (1, 2, 1)]
    assert list_partition_files(
        lake, OLD
    ) == unchanged_files and not list_partition_files(lake, NEW)


def test_fix_date_partitions_rewrites_only_affected_partitions(spark, lake):
    misplaced_row = (*NEW[:-1], START.date())
    lake.create(
        support.create_readings_df(spark, [OLD, NEW, misplaced_row, misplaced_row])
    )
    unchanged_files = list_partition_files(lake, OLD)
    assert len(fix_date_partitions(lake)) == 2 and fix_date_partitions(lake) == []
    assert_same_rows(lake.read(), [OLD, NEW, NEW, NEW])
    assert list_partition_files(lake, OLD) == unchanged_files


def test_backfill_loads_each_file_once_and_keeps_duplicate_lines(
    tmp_path, lake, rejects, is_stopped
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    # The second file's name and malformed last line are synthetic test cases.
    (export_dir / "first.json").write_text(f"{payload()}\n\n  \n{payload()}\r\n\t\n")
    run_backfill = partial(backfill, str(export_dir), lake, rejects, F.lit(START))
    assert is_stopped(run_backfill, 4)
    (export_dir / "second [1] 100%.json").write_bytes(payload().encode() + b"\n \xff")
    for _ in range(2):
        run_backfill()
        assert_same_rows(lake.read(), [reading()] * 3)
        assert collect_rows(rejects.read(), "raw_json") == [("\t",), (" �",)]


def test_backfill_error_names_file_modified_after_loading(tmp_path, lake, rejects):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "growing.json").write_text(payload())
    backfill(str(export_dir), lake, rejects)
    (export_dir / "growing.json").write_text(f"{payload()}\n{payload(value=1)}")
    (export_dir / "new.json").write_text(payload(value=2))
    with pytest.raises(ValueError, match="1 file.*growing.json"):
        backfill(str(export_dir), lake, rejects)
    assert_same_rows(lake.read(), [reading(), reading(value=2)])


def test_replay_repairs_only_recoverable_dead_letters_exactly_once(
    spark, lake, rejects
):
    epoch_seconds = int(START.timestamp())
    recoverable = [
        payload(device_type=" CO2 ", status="ok"),
        payload(value="500.0"),
        payload(timestamp=epoch_seconds),
        payload(timestamp=f"{epoch_seconds}000"),
    ]
    unrecoverable = [
        None,
        payload(value="5e2"),
        payload(value="５"),
        payload(status="\tOK"),
    ]
    initial_df = support.create_dead_letters_df(spark, recoverable + unrecoverable)
    combined_df = initial_df.union(
        support.create_dead_letters_df(spark, recoverable[:1], at(hours=1))
    )
    for dead_letters_df, recovered_count in (
        (initial_df, 4),
        (initial_df, 4),
        (combined_df, 5),
    ):
        replay(dead_letters_df, lake, rejects)
        assert_same_rows(lake.read(), [reading()] * recovered_count)
    assert_same_rows(
        rejects.read(), support.create_dead_letters_df(spark, unrecoverable)
    )


@pytest.mark.parametrize("moves", [0, 2])
def test_replay_includes_late_arriving_dead_letters(
    spark, lake, rejects, is_stopped, moves
):
    payloads = [payload(status="ok"), None]
    initial_df = support.create_dead_letters_df(spark, payloads)
    replay(initial_df, lake, rejects)
    combined_df = initial_df.union(initial_df).union(
        support.create_dead_letters_df(spark, payloads, at(days=-3))
    )
    assert is_stopped(partial(replay, combined_df, lake, rejects), moves)
    for dead_letters_df in (combined_df, initial_df):
        replay(dead_letters_df, lake, rejects)
        assert_same_rows(lake.read(), [reading()] * 3)
        assert_same_rows(rejects.read(), combined_df.filter("raw_json is null"))


def test_migration_picks_up_new_source_rows(spark, tmp_path, lake):
    invalid_rows = [reading(status="?"), reading(device="")]
    for source_rows in (
        [OLD, invalid_rows[0]],
        [NEW, invalid_rows[1]],
        [OLD, OLD, NEW, *invalid_rows],
    ):
        migrate(
            support.create_readings_df(spark, source_rows),
            support.create_readings_df(spark, []),
            lake,
            f"{tmp_path}/bad",
        )
    assert_same_rows(lake.read(), [OLD, OLD, NEW])
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_event_time_filters_are_pushed_down_to_lake_scan(spark, lake, monkeypatch):
    lake.create(support.create_readings_df(spark, [OLD, NEW]))
    incoming_df = support.create_readings_df(
        spark, [NEW, reading(time=utc_midnight(1970, 1, 2))]
    )
    monkeypatch.setattr("gaugelake.maintenance.migration.materialize", lambda df: df)
    for result_df in (
        find_changed_partitions(lake.read(), incoming_df),
        classify_migration_rows(incoming_df, lake.read()),
    ):
        pushed_filters = re.search(
            "PushedFilters: .*", support.get_physical_plan(result_df)
        )[0]
        assert pushed_filters.count("LessThanOrEqual(event_time,") == 2


def test_unit_repair_is_idempotent_and_quarantines_unknown_units(spark, tmp_path):
    expected = {
        "°C": "unchanged",
        "°F": "converted",
        " °c": "relabelled",
        "K": "quarantined",
    }
    rows = [
        reading(value=212, device_type="temperature", unit=unit) for unit in expected
    ]
    tables = [
        units.get_repaired_table(spark, f"{tmp_path}/{name}")
        for name in ("lake", "unknown")
    ]
    device_types_df = support.device_types(spark)
    for _ in range(2):
        units.repair_units(
            support.create_readings_df(spark, rows), device_types_df, *tables
        )
    repaired_df, quarantined_df = (table.read() for table in tables)
    assert collect_rows(repaired_df, "unit", "value") == [
        ("°C", 100),
        ("°C", 212),
        ("°C", 212),
    ]
    assert collect_rows(quarantined_df, "unit", "value") == [("K", 212)]
    assert (
        dict(collect_rows(repaired_df.union(quarantined_df), "sent_unit", "outcome"))
        == expected
    )
    assert set(
        collect_rows(units.normalise_units(repaired_df, device_types_df), "outcome")
    ) == {("unchanged",)}


def test_migration_is_idempotent(spark, tmp_path, lake):
    existing_row = reading(value=float("nan"))
    source_df = support.create_readings_df(
        spark, [OLD, OLD, existing_row, reading(device="", status="ok")]
    )
    for _ in range(2):
        migrate(
            source_df,
            support.create_readings_df(spark, [existing_row]),
            lake,
            f"{tmp_path}/invalid",
        )
    assert_same_rows(lake.read(), [OLD, OLD])
    quarantined_df = spark.read.parquet(f"{tmp_path}/invalid")
    assert collect_rows(quarantined_df, "failed_fields") == [("device_id,status",)]


def test_deduplication_removes_exact_duplicates(spark, tmp_path):
    readings_df = support.create_readings_df(
        spark, [OLD, OLD, reading(), reading(value=1)]
    )
    first_pass_df = deduplication.write_deduplicated(
        readings_df, f"{tmp_path}/once"
    ).read()
    second_pass_df = deduplication.write_deduplicated(
        first_pass_df, f"{tmp_path}/twice"
    ).read()
    assert_same_rows(second_pass_df.select(LAKE_SCHEMA.names), readings_df.distinct())
    for deduplicated_df, expected_copies in ((first_pass_df, 2), (second_pass_df, 1)):
        actual = collect_rows(
            deduplication.with_version_count(deduplicated_df), "copies", "versions"
        )
        assert actual == sorted([(expected_copies, 1), (1, 2), (1, 2)])


def test_promotion_loads_each_landing_file_exactly_once(spark, tmp_path, lake):
    for name in ("first", "second"):
        landing_table = lake_table(spark, f"{tmp_path}/{name}")
        for batch_id, row in enumerate([OLD, NEW]):
            landing_table.append(
                support.create_readings_df(spark, [row]), str(batch_id)
            )
            promote(landing_table, lake, f"{tmp_path}/{name}-place")
            support.delete_last_commit(f"{tmp_path}/{name}-place")
    assert_same_rows(lake.read(), [OLD, NEW] * 2)


def test_late_readings_split_and_merge_status_periods(spark, tmp_path, is_stopped):
    history = StatusHistory(spark, str(tmp_path))

    def merge_statuses(status_by_hour: dict[int, str]) -> None:
        rows = [
            reading(time=at(hours=hour), status=status)
            for hour, status in status_by_hour.items()
        ]
        history.merge(support.create_readings_df(spark, rows))

    def assert_periods(status_by_hour: dict[int, str]) -> None:
        starts = [at(hours=hour) for hour in status_by_hour]
        periods = zip(starts, [*starts[1:], None], status_by_hour.values())
        assert collect_rows(history.read()) == [("a", *period) for period in periods]

    merge_statuses({0: "OK", 2: "OK", 4: "OK", 5: "ALERT", 6: "ok"})
    merge_statuses({1: "ALERT"})
    assert_periods({0: "OK", 1: "ALERT", 2: "OK", 5: "ALERT"})
    late_statuses = {-1: "OK", 2: "ALERT", 4: "ALERT", 5: "OK"}
    assert is_stopped(partial(merge_statuses, late_statuses), 1)
    merge_statuses(late_statuses)
    assert_periods({-1: "OK", 1: "ALERT"})


def test_out_of_order_status_merges_match_full_recompute(spark, tmp_path):
    rng = random.Random(0)
    history = StatusHistory(spark, str(tmp_path))
    max_severity = {}
    severities = [0, 0, 0, 1, 2]
    for batch_size in (900, 60, 150):
        events = [
            (
                str(rng.randrange(60)),
                at(hours=8 * rng.randrange(60)),
                rng.choice(severities),
            )
            for _ in range(batch_size)
        ]
        rows = [
            reading(device, time, status=STATUSES[severity])
            for device, time, severity in events
        ]
        history.merge(support.create_readings_df(spark, rows))
        for device, time, severity in events:
            max_severity[device, time] = max(
                severity, max_severity.get((device, time), 0)
            )
    starts = [
        next(run)
        for _, run in groupby(
            sorted(max_severity), lambda key: (key[0], max_severity[key])
        )
    ]
    expected = [
        (
            *start,
            next_start[1] if next_start[0] == start[0] else None,
            STATUSES[max_severity[start]],
        )
        for start, next_start in zip(starts, [*starts[1:], (None, None)])
    ]
    assert_same_rows(history.read(), expected)


def test_incremental_status_merge_prunes_partitions_and_is_idempotent(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    history.merge(
        support.create_readings_df(
            spark, [reading(time=at(days=day)) for day in range(9)]
        )
    )
    for file in list_data_files(tmp_path / "marks"):
        if str(at(days=4).date()) not in file:
            (tmp_path / "marks" / file).write_text("spoilt on purpose for this test")
    late_rows = [
        reading(time=time, status="ALERT")
        for time in (utc_midnight(1970, 1, 1), at(days=4, hours=1))
    ]
    history.merge(support.create_readings_df(spark, late_rows))
    files = list_data_files(tmp_path / "marks")
    history.merge(support.create_readings_df(spark, late_rows))
    assert list_data_files(tmp_path / "marks") == files
    assert collect_rows(history.read(), "valid_from", "valid_to") == [
        (utc_midnight(1970, 1, 1), at()),
        (at(), at(days=4, hours=1)),
        (at(days=4, hours=1), at(days=5)),
        (at(days=5), None),
    ]


def test_status_merge_does_not_read_stored_events_twice(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    rows = [reading(str(second % 10), at(seconds=second)) for second in range(5_000)]
    with support.measured(spark) as initial_metrics:
        history.merge(support.create_readings_df(spark, rows))
    with support.measured(spark) as incremental_metrics:
        history.merge(
            support.create_readings_df(
                spark, [reading("0", at(seconds=1), status="ALERT")]
            )
        )
    assert initial_metrics["inputRecords"] < 5 * len(rows)
    assert incremental_metrics["inputRecords"] < 2 * len(rows)


def test_status_merge_handles_duplicates_nulls_and_empty_input(
    spark, tmp_path, any_slicing
):
    history = StatusHistory(spark, str(tmp_path))

    def merge_events(*events: tuple) -> None:
        rows = [
            (device, "co2", 1.0, "ppm", status, time, None)
            for device, time, status in events
        ]
        history.merge(support.create_readings_df(spark, rows * 9))

    merge_events()
    assert collect_rows(history.read()) == []
    next_day_events = [("a", at(days=1), status) for status in ("OK", "WARN", None)]
    merge_events(
        ("a", at(), "WARN"), *next_day_events, (None, at(), "OK"), ("b", None, "OK")
    )
    merge_events(
        ("a", at(hours=1), "ALERT"),
        next_day_events[0],
        (None, at(hours=1), "WARN"),
        ("c", None, "OK"),
    )
    expected = [
        ("a", at(), at(hours=1), "WARN"),
        ("a", at(hours=1), at(days=1), "ALERT"),
        ("a", at(days=1), None, "WARN"),
        (None, at(), None, "OK"),
        ("b", None, None, "OK"),
    ]
    assert_same_rows(history.read(), expected)


def test_status_merge_recovers_from_interruption_before_writing_periods(
    spark, tmp_path, monkeypatch
):
    history = StatusHistory(spark, str(tmp_path))

    def raise_interrupted(*_, **__) -> None:
        raise InterruptedError

    for method_name, hours, status in (
        ("reset", (0, 2), "OK"),
        ("upsert", (1,), "ALERT"),
    ):
        rows = [reading(time=at(hours=hour), status=status) for hour in hours]
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                f"gaugelake.sources.state_table.StateTable.{method_name}",
                raise_interrupted,
            )
            history.merge(support.create_readings_df(spark, rows))
    history.merge(
        support.create_readings_df(spark, [reading(time=at(days=1), status="WARN")])
    )
    assert collect_rows(history.read(), "valid_from", "valid_to", "status") == [
        (at(), at(hours=1), "OK"),
        (at(hours=1), at(hours=2), "ALERT"),
        (at(hours=2), at(days=1), "OK"),
        (at(days=1), None, "WARN"),
    ]
