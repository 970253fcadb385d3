"""Tests that compare models with brute-force references or check their accuracy on holdout days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_midnight
from gaugelake.models import alert_risk, anomalies, daily_rhythms, forecast
from gaugelake.plans import analytics, learning
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.tables import read_table
from gaugelake.sources.workspace import materialize
from tests import support
from tests.support import (
    assert_same_rows,
    at,
    run_sql_with_shared_views,
    payload,
    reading,
    collect_job_result,
    collect_rows,
)


def test_calibration_matches_dense_least_squares_fit(spark, data_dir):
    daily_means = (
        run_sql_with_shared_views("FROM usable", data_dir)
        .groupby([*SERIES_KEY, "event_date"])["value"]
        .mean()
    )
    result_pdf = collect_job_result(analytics.calibration_offsets, spark, data_dir)
    for device_type, type_pdf in daily_means.reset_index().groupby("device_type"):
        design = pd.get_dummies(
            type_pdf[["device_id", "event_date"]], dtype=float
        ).to_numpy()
        day_counts = type_pdf.groupby("device_id").size()
        ridge = np.eye(len(day_counts), design.shape[1])
        targets = np.concatenate([type_pdf["value"], np.zeros(len(ridge))])
        offsets = np.linalg.lstsq(np.vstack([design, ridge]), targets)[0][: len(ridge)]
        actual_pdf = result_pdf[result_pdf["device_type"] == device_type].sort_values(
            "device_id"
        )
        assert list(actual_pdf["day_count"]) == list(day_counts)
        np.testing.assert_allclose(actual_pdf["type_mean"], type_pdf["value"].mean())
        np.testing.assert_allclose(
            actual_pdf["adjusted_mean"] - actual_pdf["type_mean"], offsets, atol=1e-7
        )


def test_similar_series_search_is_near_optimal_with_exact_correlations(spark, data_dir):
    usable_pdf = run_sql_with_shared_views("FROM usable", data_dir)
    block = (usable_pdf["event_time"] - learning.CURVE_START) // pd.Timedelta(hours=6)
    curves = usable_pdf.assign(block=block).pivot_table("value", SERIES_KEY, "block")
    curves = curves.reindex(columns=range(learning.CURVE_BLOCKS))
    curves = curves[
        (curves.count(axis=1) >= 42) & (curves.max(axis=1) - curves.min(axis=1) > 1e-6)
    ]
    correlation_matrix = curves.T.fillna(curves.mean(axis=1)).corr()

    result_pdf = collect_job_result(learning.similar_series_search, spark, data_dir)
    assert len(result_pdf) == len(curves) * min(3, len(curves) - 1) > 0
    correlation_gaps = []
    for row in result_pdf.itertuples():
        series_key = (row.device_id, row.device_type)
        neighbour_key = (row.other_device_id, row.other_device_type)
        correlations = correlation_matrix[series_key].drop(series_key)
        assert row.correlation == pytest.approx(correlations[neighbour_key], abs=1e-6)
        correlation_gaps.append(
            correlations.nlargest(row.place).iloc[-1] - row.correlation
        )
    assert np.quantile(correlation_gaps, 0.9) <= 0.05


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    usable_pdf = run_sql_with_shared_views("FROM usable", data_dir)
    usable_pdf["block"] = usable_pdf["event_time"].dt.hour // 4
    means = usable_pdf.pivot_table("value", SERIES_KEY, "block")
    means = means[means.notna().all(axis=1) & (means.std(axis=1, ddof=0) >= 1e-6)]
    profiles = means.sub(means.mean(axis=1), axis=0).div(
        means.std(axis=1, ddof=0), axis=0
    )

    def compute_squared_distances(centroids: pd.DataFrame) -> np.ndarray:
        return ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        centroids = profiles.sample(4, random_state=seed)
        for _ in range(15):
            centroids = profiles.groupby(
                compute_squared_distances(centroids).argmin(axis=1)
            ).mean()
        return compute_squared_distances(centroids).min(axis=1).sum()

    result_pdf = collect_job_result(
        learning.device_profile_clusters, spark, data_dir
    ).set_index(SERIES_KEY)
    assert sorted(result_pdf.index) == list(profiles.index) and set(
        result_pdf["cluster"]
    ) <= {0, 1, 2, 3}
    result_pdf = result_pdf.loc[profiles.index]
    sq_distances = compute_squared_distances(
        profiles.groupby(result_pdf["cluster"]).mean()
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(profiles)), result_pdf["cluster"]
    ]
    np.testing.assert_allclose(
        result_pdf["distance"], np.sqrt(assigned_sq_distances), atol=1e-7
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(40))
    )


def test_clustering_is_deterministic_across_partition_counts(
    spark, awkward_dir, tmp_path
):
    profiles_df = materialize(
        daily_rhythms.build_daily_profiles(
            read_table(spark, awkward_dir, "lake_readings")
        )
    )
    models = [
        daily_rhythms.RhythmClusters(spark, f"{tmp_path}/{num_partitions}")
        for num_partitions in (1, 5)
    ]
    for model, num_partitions in zip(models, (1, 5)):
        model.fit(profiles_df.repartition(num_partitions))
    assert_same_rows(*[model.assign(profiles_df) for model in models])


def test_clustering_handles_imbalanced_clusters_and_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = np.repeat(range(4), [12_000, 6_000, 2_000, 5])
    centroids = 0.2 + np.array([0.03, 0.03, 0.03, 2.0])[:, None] * np.eye(4, 6)
    points = centroids[labels] + rng.normal(0, 0.01, (len(labels), 6))
    features_pdf = pd.DataFrame(points, columns=daily_rhythms.BLOCK_COLUMNS)
    profiles_pdf = features_pdf.assign(
        device_id=features_pdf.index.map(str), device_type="co2", reading_count=1
    )
    profiles_df = materialize(spark.createDataFrame(profiles_pdf))
    model = daily_rhythms.RhythmClusters(spark, str(tmp_path))
    with pytest.raises(ArithmeticError, match="did not converge"):
        model.fit(profiles_df, max_steps=0)
    model.fit(profiles_df)
    result_pdf = (
        model.assign(profiles_df)
        .toPandas()
        .sort_values("device_id", key=lambda ids: ids.map(int))
    )
    means = features_pdf.groupby(result_pdf["cluster"].to_numpy()).mean().to_numpy()
    nearest_cluster = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == result_pdf["cluster"]).mean() >= 0.98
    assert (result_pdf["distance"] ** 2).sum() <= 1.05 * (
        (points - centroids[labels]) ** 2
    ).sum()


def test_forecast_beats_mean_baseline_on_holdout_days(spark, data_root, tmp_path):
    data_dir, (cutoff, end) = data_root / "sf0.1", learning.FORECAST_PERIOD
    hourly_pdf = run_sql_with_shared_views(
        "SELECT device_id, device_type, date_trunc('hour', event_time) AS hour_start, "
        "avg(value) AS mean FROM usable GROUP BY ALL",
        data_dir,
    )
    training_stats = (
        hourly_pdf[hourly_pdf["hour_start"] < cutoff]
        .groupby(SERIES_KEY)["mean"]
        .agg(["size", "mean"])
    )
    holdout_pdf = hourly_pdf[
        hourly_pdf["hour_start"].between(cutoff, end, inclusive="left")
    ]
    expected_pdf = holdout_pdf.merge(
        training_stats.query("size >= 48"), on=SERIES_KEY, suffixes=("", "_before")
    )

    readings_df = read_table(spark, data_dir, "lake_readings")
    result_pdf = (
        forecast.backtest(readings_df, str(tmp_path), cutoff, end).toArrow().to_pandas()
    )
    joined_pdf = result_pdf.merge(expected_pdf, validate="1:1")
    assert len(joined_pdf) == len(result_pdf) == len(expected_pdf)
    np.testing.assert_allclose(
        joined_pdf[["actual_mean", "baseline"]], joined_pdf[["mean", "mean_before"]]
    )
    absolute_errors = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf["actual_mean"], axis=0)
        .abs()
    )
    median_errors = absolute_errors.groupby(result_pdf["device_type"]).median()
    assert (
        len(median_errors) == 5
        and (median_errors["forecast"] <= 0.8 * median_errors["baseline"]).all()
    )
    reported_pdf = (
        spark.read.parquet(f"{tmp_path}/errors").toPandas().sort_values("device_type")
    )
    np.testing.assert_allclose(
        reported_pdf["forecast_error"], median_errors["forecast"], rtol=0.01
    )


def test_alert_risk_meets_minimum_auc_on_holdout_set(spark, data_root, tmp_path):
    readings_df = read_table(spark, data_root / "sf0.1", "lake_readings")
    result_pdf = alert_risk.backtest(
        readings_df, str(tmp_path), learning.RISK_CUTOFF
    ).toPandas()
    positives = result_pdf["next_is_alert"].sum()
    negatives = (~result_pdf["next_is_alert"]).sum()
    positive_ranks = result_pdf["risk"].rank()[result_pdf["next_is_alert"]]
    auc = (positive_ranks.sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.65
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quality"), [(positives, negatives, auc)]
    )


def test_alert_risk_scores_every_non_alert_event_with_a_successor(spark, data_dir):
    expected_pdf = run_sql_with_shared_views(
        "SELECT device_id, event_time, bool_or(status = 'ALERT') AS alerting, "
        "lead(alerting) OVER (PARTITION BY device_id ORDER BY event_time) AS next_is_alert "
        "FROM lake_readings GROUP BY device_id, event_time "
        "QUALIFY NOT alerting AND next_is_alert IS NOT NULL",
        data_dir,
    )
    expected_pdf = expected_pdf[expected_pdf["event_time"] >= learning.RISK_CUTOFF]
    result_pdf = collect_job_result(learning.alert_risk_model, spark, data_dir)
    assert (
        len(result_pdf.merge(expected_pdf, validate="1:1"))
        == len(result_pdf)
        == len(expected_pdf)
    )
    assert result_pdf["risk"].between(0, 1).all()


def test_future_readings_do_not_leak_into_forecasts_or_risk_scores(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, "lake_readings")
    cutoff = at(days=7)
    change_time = at(days=9)
    end = at(days=11)
    altered_df = readings_df.withColumn(
        "value",
        F.when(F.col("event_time") >= change_time, -F.col("value")).otherwise(
            F.col("value")
        ),
    )
    forecasts, risks = [], []
    for name, input_df in {"stored": readings_df, "altered": altered_df}.items():
        forecast_df = forecast.backtest(
            input_df, f"{tmp_path}/{name}-forecast", cutoff, end
        )
        forecasts.append(forecast_df.drop("actual_mean"))
        risk_df = alert_risk.backtest(input_df, f"{tmp_path}/{name}-risk", cutoff)
        risks.append(risk_df.where(F.col("event_time") < change_time))
    assert_same_rows(*forecasts)
    assert_same_rows(*risks)
    assert np.isfinite(collect_rows(forecasts[0], "forecast")).all()


def test_injected_faults_rank_as_top_daily_anomalies(spark, tmp_path):
    rng = np.random.default_rng(0)
    injected_faults = {
        "level": (1, 2),
        "alerts": (2, 4),
        "silence": (3, 6),
        "rejects": (4, 8),
    }
    rows = [
        reading(
            str(device),
            at(days=day, hours=hour),
            value=rng.normal(400 + 20 * device, 10)
            + 300 * ((device, day) == injected_faults["level"]),
            status=(
                "ALERT"
                if (device, day) == injected_faults["alerts"] or rng.random() < 0.02
                else "OK"
            ),
        )
        for device, day, hour in np.ndindex(30, 10, 24)
        if (device, day) != injected_faults["silence"] and rng.random() < 0.9
    ]
    dead_letters_df = support.create_dead_letters_df(
        spark, [payload(device_id="4", value=None)] * 60 + [None], at(days=8)
    )
    signals_df = materialize(
        anomalies.compute_daily_signals(
            support.create_readings_df(spark, rows), dead_letters_df
        )
    )
    model = anomalies.AnomalyModel(spark, str(tmp_path))
    model.fit(signals_df)
    top_anomalies = collect_rows(
        anomalies.get_top_anomalies(model.score(signals_df), 1),
        "day",
        "device_id",
        "main_signal",
    )
    for fault, (device, day) in injected_faults.items():
        _, top_device, signal = top_anomalies[day]
        assert top_device == str(device)
        assert signal in (("volume", "coverage") if fault == "silence" else (fault,))


def test_long_and_ongoing_outages_rank_as_top_anomaly_every_day(spark, tmp_path):
    outages = {"0": range(3, 12), "1": range(12, 30)}
    rows = [
        reading(str(device), at(days=day, hours=3 * slot))
        for device, day, slot in np.ndindex(30, 30, 8)
        if day not in outages.get(str(device), ())
    ]
    rows += [
        reading("2", utc_midnight(1970, 1, 1)),
        reading("2", utc_midnight(2036, 1, 1)),
    ]
    signals_df = anomalies.compute_daily_signals(
        support.create_readings_df(spark, rows),
        support.create_dead_letters_df(spark, []),
    )
    signals_df = materialize(signals_df)
    model = anomalies.AnomalyModel(spark, str(tmp_path))
    assert signals_df.count() == 30 * 30 + 2
    model.fit(signals_df)
    top_device_by_day = dict(
        collect_rows(
            anomalies.get_top_anomalies(model.score(signals_df), 1), "day", "device_id"
        )
    )
    assert all(
        top_device_by_day[at(days=day).date()] == device
        for device in outages
        for day in outages[device]
    )


@pytest.mark.parametrize(
    "crowded_day", [0, 4, 9], ids=["shrinking", "one crowded day", "growing"]
)
def test_outages_are_detected_regardless_of_active_fleet_size(spark, crowded_day):
    rows = [reading("steady", at(days=day)) for day in range(10) if day not in (2, 7)]
    rows += [reading(str(device), at(days=crowded_day)) for device in range(20)]
    signals_df = anomalies.compute_daily_signals(
        support.create_readings_df(spark, rows),
        support.create_dead_letters_df(spark, []),
    )
    outage_days = [("steady", 2), ("steady", 7)]
    outage_days += [
        (str(device), day) for device in range(20) for day in range(crowded_day + 1, 10)
    ]
    actual = collect_rows(signals_df.where("reading_count = 0"), "device_id", "day")
    assert sorted(actual) == sorted(
        (device, at(days=day).date()) for device, day in outage_days
    )


def test_anomaly_scores_are_finite_and_ranked(spark, data_dir):
    result_pdf = collect_job_result(
        learning.device_day_anomaly_scores, spark, data_dir
    ).sort_values("place")
    assert np.isfinite(result_pdf["score"]).all()
    for _, day_pdf in result_pdf.groupby("day"):
        assert list(day_pdf["place"]) == list(range(1, len(day_pdf) + 1))
        assert day_pdf["score"].is_monotonic_decreasing
