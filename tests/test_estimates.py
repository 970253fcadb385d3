"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gaugelake.schema import READING_KEY
from gaugelake.series.thinning import apply_deadband_filter
from gaugelake.sketches.heavy_senders import HeavyHitters
from gaugelake.sketches.resend_screen import ReadingBloomFilter
from gaugelake.sketches.sampling import stratified_sample
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.tables import read_table
from gaugelake.sources.topic import FileTopic
from tests import support
from tests.support import at, message, payload, reading, collect_rows

STRATUM_COLUMNS = ["device_type", "status"]
DEADBANDS = {
    device_type: (high - low) / 10 + 1e-6
    for device_type, _, low, high, _ in support.DEVICE_TYPES
}


def test_heavy_hitters_summary_stays_bounded_across_batches_and_restarts(
    spark, tmp_path
):
    topic = FileTopic(f"{tmp_path}/topic")
    for batch in range(3):
        device_ids = [f"{batch}-{n % 90}" for n in range(270)]
        device_ids += ["steady"] * 30 + ["burst"] * 50 * batch
        support.publish_messages(
            topic.path,
            [message(payload(device_id=device_id), 0) for device_id in device_ids],
        )
        view = HeavyHitters(spark, f"{tmp_path}/view", min_share=0.08, counters=40)
        heavy_hitters_df = view.catch_up(topic.read_stream(spark))
        assert view.summary.read().count() <= 41
        support.delete_last_commit(tmp_path / "view/checkpoints/heavy_senders")
    (_, burst_count, total), (_, steady_count, _) = collect_rows(heavy_hitters_df)
    assert (
        total == 1_050
        and 0 <= 150 - burst_count <= total / 41
        and 0 <= 90 - steady_count <= total / 41
    )


def test_bloom_filter_uses_under_three_bytes_per_reading(spark, data_root, tmp_path):
    readings_df = read_table(spark, data_root / "sf0.01", "lake_readings")
    ReadingBloomFilter(spark, str(tmp_path)).build(readings_df)
    _, size_bytes = HadoopPath(spark, str(tmp_path)).usage()
    assert size_bytes < 3 * readings_df.count()


def test_stratified_sample_draws_duplicates_independently_and_is_deterministic(spark):
    id_with_duplicates = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("id")
    )
    df = spark.range(9_000).select(id_with_duplicates, F.lit("all").alias("stratum"))
    sample = collect_rows(stratified_sample(df, ["stratum"], 600), "id")
    assert sample.count((-1,)) == pytest.approx(200, abs=50)
    assert (
        collect_rows(stratified_sample(df.repartition(5), ["stratum"], 600), "id")
        == sample
    )
    assert collect_rows(stratified_sample(df, ["stratum"], 600, seed=1), "id") != sample


def reference_deadband_filter(
    points: list[tuple], deadbands: dict[str, float]
) -> list[tuple]:
    last_retained_values, retained_points = {}, []
    for device_id, device_type, event_time, value in sorted(points):
        if (
            abs(value - last_retained_values.get((device_id, device_type), np.inf))
            > deadbands[device_type]
        ):
            last_retained_values[device_id, device_type] = value
            retained_points.append((device_id, device_type, event_time, value))
    return retained_points


def test_deadband_filter_matches_reference_across_slices(spark, tiny_slices):
    steps = np.arange(200.0)
    random_walk = np.random.default_rng(0).normal(0, 30, 200).cumsum()
    series = {
        "flat": 0 * steps,
        "rising": 3 * steps,
        "swinging": 75 * np.sin(steps),
        "walk": random_walk,
    }
    rows = [
        reading(name, at(seconds=n), y)
        for name in series
        for n, y in enumerate(series[name])
    ]
    readings_df = support.create_readings_df(spark, rows)
    expected = reference_deadband_filter(
        collect_rows(readings_df, *READING_KEY, "value"), DEADBANDS
    )
    support.assert_same_rows(
        apply_deadband_filter(readings_df, support.device_types(spark)), expected
    )


def test_deadband_filter_avoids_python_udf_for_typical_series(spark):
    random_walk = np.random.default_rng(0).normal(0, 30, 3_000).cumsum()
    readings_df = support.create_readings_df(
        spark, [reading("a", at(minutes=n), y) for n, y in enumerate(random_walk)]
    )
    filtered_df = apply_deadband_filter(readings_df, support.device_types(spark))
    assert "InArrow" not in support.get_physical_plan(filtered_df)
    support.assert_same_rows(
        filtered_df,
        reference_deadband_filter(
            collect_rows(readings_df, *READING_KEY, "value"), DEADBANDS
        ),
    )
