"""End-to-end CLI tests, from feed generation to lake maintenance."""

import signal
import subprocess
import sys
from pathlib import Path

import pytest

import gaugelake
from gaugelake.cli import main
from gaugelake.plans import catalog
from gaugelake.schema import READING_COLUMNS, TABLE_SCHEMAS
from gaugelake.sources.folder_table import dead_letter_table, lake_table
from tests import support
from tests.support import (
    at,
    list_data_files,
    message,
    payload,
    reading,
    collect_rows,
    wait_until,
)

PROJECT_ROOT = Path(gaugelake.__file__).parents[1]
OUTPUT_ARGS = (
    "--lake-path @landing --lake-checkpoint @landing-place "
    "--dead-letter-path @rejects --dead-letter-checkpoint @rejects-place"
)


@pytest.fixture
def words(tmp_path):
    """Return a function that splits a command line, expanding ``@name`` to ``tmp_path/name``."""
    return lambda command_line: [
        arg.replace("@", f"{tmp_path}/") for arg in command_line.split()
    ]


@pytest.fixture
def run(spark, words):
    def run_command(command_line: str) -> None:
        assert main(words(command_line)) == 0

    return run_command


def test_feed_ingest_promote_compact_and_publish(spark, tmp_path, run):
    for total in (20, 40):
        run(f"feed --target @topic --checkpoint @feed-place --rate 20 --total {total}")
        run(
            f"ingest --source @topic {OUTPUT_ARGS} --starting-offsets earliest --prepare-only"
        )
        run(f"ingest --source @topic {OUTPUT_ARGS} --drain")
        run("sweep --landing @landing --quarantine @orphans --ingest-stopped")
        run("promote --landing @landing --lake @lake --checkpoint @lake-place")
    run("compact --lake @lake")
    run("publish --lake @lake --target @copy")
    lake = lake_table(spark, f"{tmp_path}/lake")
    assert lake.read().count() == spark.read.parquet(f"{tmp_path}/copy").count() == 40
    assert len(list_data_files(lake.root)) == lake.row_counts().count()
    assert not list_data_files(tmp_path / "rejects")


def test_lake_load_and_maintenance_commands(spark, tmp_path, run):
    (tmp_path / "export").mkdir()
    repairable = payload(at(hours=1), status="ok")
    lines = [payload(), payload(at(days=-9)), payload(device_id="x"), repairable]
    (tmp_path / "export" / "lines.json").write_text("\n".join([*lines, "?"]))
    support.publish_messages(tmp_path / "topic", [message(payload(value=7), 0)])
    support.devices(spark, [("a", "co2")]).write.parquet(f"{tmp_path}/devices")
    flat_rows = [
        reading(),
        reading(time=at(hours=2)),
        reading(time=at(hours=2)),
        reading(status="?"),
    ]
    support.create_readings_df(spark, flat_rows).select(READING_COLUMNS).write.parquet(
        f"{tmp_path}/flat"
    )

    run("backfill --export @export --lake @lake --dead-letters @rejects")
    run("replay --dead-letters @rejects --lake @lake --remaining @remaining")
    run("migrate --flat @flat --stored @lake --lake @lake --quarantine @invalid")
    run("upsert --messages @topic --lake @lake")
    run("remove-unregistered --lake @lake --devices @devices --quarantine @strangers")
    run("expire --lake @lake --summaries @summaries --keep-from 2026-03-05")
    run("refile --lake @lake")
    run("repair-units --lake @lake --target @repaired --quarantine @unknown-units")
    run("deduplicate --lake @repaired --target @distinct")
    support.assert_same_rows(
        lake_table(spark, f"{tmp_path}/distinct").read(),
        [reading(value=7), reading(time=at(hours=1)), reading(time=at(hours=2))],
    )
    assert collect_rows(
        dead_letter_table(spark, f"{tmp_path}/remaining").read(), "raw_json"
    ) == [("?",)]


def test_watch_prints_view_on_exit(spark, tmp_path, run, capsys):
    support.publish_messages(
        tmp_path / "topic", [message(payload(device_id="talker"), 0)]
    )
    support.devices(spark, [("talker", "co2"), ("mute", "co2")]).write.parquet(
        f"{tmp_path}/fleet"
    )
    run("watch silent-devices --source @topic --path @view --devices @fleet --drain")
    stdout = capsys.readouterr().out
    assert "mute" in stdout and "talker" not in stdout


def test_ingest_resumes_from_saved_offsets_and_views_read_its_output(
    spark, tmp_path, run, capsys
):
    history = [message(payload(at(minutes=n), value=500 + n % 2), n) for n in range(50)]
    support.publish_messages(tmp_path / "topic", history)
    committed_offsets = [(0, "iot_good_records", 0, 0, 10, at(), True)]
    support.create_df(
        spark, committed_offsets, TABLE_SCHEMAS["batch_offsets"]
    ).write.parquet(f"{tmp_path}/offsets")
    run(f"ingest --source @topic {OUTPUT_ARGS} --saved-offsets @offsets --drain")
    run("watch daily-totals --source @landing --path @totals --drain")
    assert "|co2|40|0|1|500.5|" in capsys.readouterr().out.replace(" ", "")

    support.publish_messages(tmp_path / "topic", [message(payload(value=900), 50)])
    run(
        "watch baseline-outliers --source @topic --path @outliers --history @landing --drain"
    )
    assert "|900.0|500.5|" in capsys.readouterr().out.replace(" ", "")


def test_run_writes_job_result(spark, tmp_path, run, awkward_dir):
    run(f"run fleet_audit --data-dir {awkward_dir} --output @audit")
    output_df = spark.read.parquet(f"{tmp_path}/audit")
    support.assert_matches_sql(output_df, catalog.get_sql("fleet_audit"), awkward_dir)


def test_help_and_docs_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(catalog.get_jobs()) <= set(capsys.readouterr().out.split())
    docs = (PROJECT_ROOT / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in catalog.get_jobs() if f"| `{name}` |" not in docs] == []


def test_invalid_settings_fail_and_report_all_errors(words, capsys):
    assert (
        main(
            words(
                f"ingest --source @topic {OUTPUT_ARGS} --topic= --starting-offsets middle"
            )
        )
        == 2
    )
    assert main(words("watch silent-devices --source @topic --path @view")) == 2
    stderr = capsys.readouterr().err
    assert all(
        error in stderr for error in ("topic is empty", "'middle'", "needs --devices")
    )


def test_missing_lake_path_raises(run):
    with pytest.raises(FileNotFoundError):
        run("compact --lake @nowhere")


def test_service_logs_to_file_and_exits_cleanly_on_sigterm(tmp_path, words):
    support.publish_messages(tmp_path / "topic", [message(payload(), 0)])
    command_line = f"--log-file @log ingest --source @topic {OUTPUT_ARGS} --starting-offsets earliest"
    command = [sys.executable, "-m", "gaugelake", *words(command_line)]
    with subprocess.Popen(command, cwd=PROJECT_ROOT) as service:
        first_commit = tmp_path / "landing-place/commits/0"
        try:
            wait_until(lambda: service.poll() is not None or first_commit.exists())
        finally:
            service.send_signal(signal.SIGTERM)
        assert service.wait(60) == 0
    log_text = (tmp_path / "log").read_text()
    assert "[iot_good_records] " in log_text and log_text.endswith("stopped\n")
    assert len(list_data_files(tmp_path / "landing")) == 1
