"""Tests for built-in ingest and publishing jobs whose output includes timings or random values."""

from datetime import datetime, timedelta, timezone

from gaugelake.plans import ingest, producing
from gaugelake.plans.catalog import with_shared_ctes
from gaugelake.schema import READING_COLUMNS, SERIES_KEY
from tests.support import (
    assert_matches_sql,
    run_sql_with_shared_views,
    collect_job_result,
    collect_rows,
)


def test_dead_letters_contain_rejected_payloads_with_processing_time(spark, data_dir):
    started_at = datetime.now(timezone.utc)
    dead_letters_df = ingest.ingest_dead_letters(spark, str(data_dir))
    expected_sql = with_shared_ctes("SELECT raw_json FROM parsed WHERE NOT is_accepted")
    assert_matches_sql(dead_letters_df.select("raw_json"), expected_sql, data_dir)
    ((rejected_at, reason, rejected_date),) = set(
        collect_rows(dead_letters_df.drop("raw_json"))
    )
    assert started_at <= rejected_at <= datetime.now(timezone.utc)
    assert (reason, rejected_date) == ("schema_validation_failed", rejected_at.date())


def test_progress_totals_match_topic_message_counts(spark, data_dir):
    totals_df = ingest.ingest_progress_table(spark, str(data_dir))
    expected_sql = with_shared_ctes(
        "SELECT query_name, (sum(count(*)) OVER ())::BIGINT AS input_rows, "
        "count(*) AS written_rows FROM routed GROUP BY query_name"
    )
    assert_matches_sql(
        totals_df.drop("batch_count", "duration_ms"), expected_sql, data_dir
    )
    expected_batches = 1 if (data_dir / "sensor_messages.parquet").is_file() else 2
    assert collect_rows(totals_df, "batch_count") == [
        (expected_batches,),
        (expected_batches,),
    ]


def test_published_readings_round_trip_unchanged(spark, data_dir):
    received_df = producing.publish_readings(spark, str(data_dir)).drop("payload")
    expected_sql = f"SELECT 'iot_sensors' AS topic, {', '.join(READING_COLUMNS)} FROM lake_readings"
    assert_matches_sql(received_df, expected_sql, data_dir)


def test_generated_readings_match_registered_devices(spark, data_dir):
    devices = run_sql_with_shared_views(
        "FROM devices JOIN device_types USING (device_type)", data_dir
    )
    readings = collect_job_result(producing.generate_fleet_readings, spark, data_dir)
    feed = collect_job_result(producing.generate_and_publish_feed, spark, data_dir)
    for generated in (readings, feed):
        matched = generated.merge(devices, on=[*SERIES_KEY, "unit"])
        assert len(matched) == len(generated) == 100 * len(devices)
        assert (
            matched["value"].between(matched["low_value"], matched["high_value"]).all()
        )
    start = producing.FEED_START
    assert set(readings["event_time"]) == {
        start + timedelta(minutes=n) for n in range(100)
    }
    assert set(feed["event_time"]) == {
        start + timedelta(milliseconds=n) for n in range(len(feed))
    }
