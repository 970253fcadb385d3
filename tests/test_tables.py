"""Tests for partitioned tables, state tables and the shared workspace."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugelake.reports.summaries import read_date_range
from gaugelake.sources.folder_table import lake_table
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.state_table import StateTable
from gaugelake.sources.workspace import materialize, new_scratch_path, release
from tests import support
from tests.support import assert_same_rows, at, list_data_files, reading, collect_rows

DAILY_READINGS = [reading(time=at(days=day)) for day in range(3)]
PARTITION_DIRS = [f"event_date=2026-03-1{day}/device_type=co2" for day in range(3)]


def test_edge_case_partition_values_round_trip_and_can_be_replaced(spark, tmp_path):
    rows = [
        reading(device_type=device_type)
        for device_type in ("", "007", "a/b=c%", "é *", "co2")
    ]
    lake = lake_table(spark, f"{tmp_path}/lake")
    lake.create(support.create_readings_df(spark, rows))
    assert_same_rows(lake.read(), rows)
    lake.replace(lake.folders_of(support.create_readings_df(spark, rows[:-1])), None)
    assert_same_rows(lake.read(), rows[-1:])


def test_append_is_idempotent_per_change_id(spark, tmp_path):
    lake = lake_table(spark, f"{tmp_path}/lake")
    readings_df = support.create_readings_df(spark, DAILY_READINGS)
    assert [lake.append(readings_df, change_id) for change_id in "aab"] == [
        True,
        False,
        True,
    ]
    assert_same_rows(lake.read(), DAILY_READINGS * 2)


@pytest.mark.parametrize("moves", range(7))
def test_interrupted_replace_is_atomic(spark, tmp_path, is_stopped, moves):
    lake = lake_table(spark, f"{tmp_path}/lake")
    lake.create(support.create_readings_df(spark, DAILY_READINGS))
    new_rows = [reading("b", at(days=day)) for day in (0, 1)]
    assert is_stopped(
        partial(
            lake.replace,
            PARTITION_DIRS[:2],
            support.create_readings_df(spark, new_rows),
        ),
        moves,
    )
    expected = new_rows + DAILY_READINGS[2:] if moves else DAILY_READINGS
    assert_same_rows(lake.read(), expected)
    lake.finish_pending_change()
    assert_same_rows(
        spark.read.parquet(lake.root.uri).select(lake.schema.names), expected
    )


@pytest.mark.parametrize("step", ["/_retired/", "/new/"])
def test_replace_recovers_from_move_interrupted_after_copy(
    spark, tmp_path, monkeypatch, step
):
    lake = lake_table(spark, f"{tmp_path}/lake")
    lake.create(support.create_readings_df(spark, DAILY_READINGS))
    original_move_to = HadoopPath.move_to

    def copy_then_fail(source: HadoopPath, target: HadoopPath) -> None:
        if step in f"{source} {target}":
            shutil.copytree(
                *(path.uri.removeprefix("file:") for path in (source, target))
            )
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", copy_then_fail)
        lake.replace(
            PARTITION_DIRS[:1], support.create_readings_df(spark, [reading("b")])
        )
    lake.finish_pending_change()
    assert_same_rows(lake.read(), [reading("b"), *DAILY_READINGS[1:]])


def test_rewrite_aborts_on_row_count_mismatch(spark, tmp_path):
    lake = lake_table(spark, f"{tmp_path}/lake")
    lake.create(support.create_readings_df(spark, DAILY_READINGS * 2))
    with pytest.raises(RuntimeError, match="row count"):
        lake.rewrite(
            {PARTITION_DIRS[0]: 2},
            support.create_readings_df(spark, DAILY_READINGS[:1]),
        )
    assert_same_rows(lake.read(), DAILY_READINGS * 2)


def test_batch_write_to_streaming_sink_is_rejected(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a streaming query"):
        lake_table(spark, str(tmp_path)).append(
            support.create_readings_df(spark, DAILY_READINGS), "a"
        )


def test_read_date_range_prunes_partitions(spark, tmp_path):
    lake = lake_table(spark, f"{tmp_path}/lake")
    lake.create(
        support.create_readings_df(
            spark, [*DAILY_READINGS, reading(device_type="sound")]
        )
    )
    for file in list_data_files(lake.root):
        if not file.startswith(tuple(PARTITION_DIRS[:2])):
            (tmp_path / "lake" / file).write_text("spoilt on purpose for this test")
    assert_same_rows(
        read_date_range(lake, date(2026, 3, 1), date(2026, 3, 11), "co2"),
        DAILY_READINGS[:2],
    )
    assert read_date_range(lake, date(2020, 1, 1), date(2020, 1, 2), "co2").isEmpty()


def test_state_table_upserts_match_reference_dict_across_generations(spark, tmp_path):
    schema = "key string, number long"
    table = StateTable(spark, str(tmp_path), schema, ["key"], versions_per_generation=3)
    keys, snapshots = ["a", "b", None, "c"], [{}]
    for version in range(7):
        updates = {keys[version % 4]: version, keys[version % 3]: version}
        deletes = {keys[(version + 2) % 4]: 0}
        updates_df, deletes_df = (
            support.create_df(spark, entries.items(), schema)
            for entries in (updates, deletes)
        )
        assert table.upsert(version, updates_df, deletes_df)
        assert not table.upsert(version, deletes_df)
        snapshots.append(
            {k: v for k, v in snapshots[-1].items() if k not in deletes} | updates
        )
    assert [
        dict(collect_rows(table.read(before=version))) for version in range(8)
    ] == snapshots


def test_small_upserts_do_not_rewrite_large_state_table(spark, tmp_path):
    table = StateTable(
        spark, str(tmp_path), "id long", ["id"], versions_per_generation=2
    )
    table.upsert(0, spark.range(100_000))
    _, initial_bytes = table.root.usage()
    for version in range(1, 7):
        table.upsert(
            version,
            spark.range(-version, 1 - version),
            spark.range(version, version + 1),
        )
    assert table.root.usage()[1] < 1.2 * initial_bytes
    assert len(outdated_dirs := table.outdated_folders()) == 3
    for directory in outdated_dirs:
        shutil.rmtree(directory.removeprefix("file:"))
    assert collect_rows(table.read().filter("id < 8")) == [
        (n,) for n in [*range(-6, 1), 7]
    ]
    assert table.read(before=6).count() == 100_000


def test_uncommitted_version_is_ignored(spark, tmp_path, is_stopped):
    table = StateTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(0, spark.range(1))
    assert is_stopped(partial(table.upsert, 1, spark.range(5)), 0)
    assert collect_rows(table.read()) == [(0,)]
    assert table.upsert(1, spark.range(2))
    assert collect_rows(table.read()) == [(0,), (1,)]


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)
    release(materialized_df)
    assert not any(HadoopPath(spark, file).exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
