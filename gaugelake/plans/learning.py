"""Jobs that train and evaluate models on lake data."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.clock import utc_midnight
from gaugelake.models import alert_risk, anomalies, daily_rhythms, forecast
from gaugelake.models.similar_series import find_similar_series
from gaugelake.plans.inputs import read_dead_letters_for_parsing
from gaugelake.sources.tables import read_table
from gaugelake.sources.workspace import materialize, new_scratch_path

CURVE_START = utc_midnight(2026, 3, 2)
CURVE_BLOCKS = 84
FORECAST_PERIOD = utc_midnight(2026, 3, 20), utc_midnight(2026, 3, 23)
RISK_CUTOFF = utc_midnight(2026, 3, 18)


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's three nearest neighbours by time series similarity over three weeks."""
    return find_similar_series(
        read_table(spark, data_dir, "lake_readings"), CURVE_START, CURVE_BLOCKS
    )


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign devices of all types to four clusters by the shape of their daily profile."""
    profiles = materialize(
        daily_rhythms.build_daily_profiles(read_table(spark, data_dir, "lake_readings"))
    )
    model = daily_rhythms.RhythmClusters(
        spark, new_scratch_path(spark, "rhythm-clusters")
    )
    model.fit(profiles)
    return model.assign(profiles)


def hourly_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly forecasts for ``FORECAST_PERIOD`` against the actual values."""
    readings = read_table(spark, data_dir, "lake_readings")
    return forecast.backtest(
        readings, new_scratch_path(spark, "forecast"), *FORECAST_PERIOD
    )


def alert_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert risk and actual outcome for each non-alert reading from ``RISK_CUTOFF`` on."""
    readings = read_table(spark, data_dir, "lake_readings")
    return alert_risk.backtest(
        readings, new_scratch_path(spark, "alert-risk"), RISK_CUTOFF
    )


def device_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most anomalous devices per day, with the contributing signals."""
    readings = read_table(spark, data_dir, "lake_readings")
    daily_signals = materialize(
        anomalies.compute_daily_signals(
            readings, read_dead_letters_for_parsing(spark, data_dir)
        )
    )
    model = anomalies.AnomalyModel(spark, new_scratch_path(spark, "anomaly-model"))
    model.fit(daily_signals)
    return anomalies.get_top_anomalies(model.score(daily_signals))
