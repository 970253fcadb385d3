"""Forecast each series' hourly values from its daily seasonality and recent level."""

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, period_index, period_start
from gaugelake.functions.numbers import clamp
from gaugelake.functions.readings import is_usable
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.tables import write_and_reload

# Shrinks the seasonal component towards zero for series observed at only a few hours of the day.
_RIDGE_PENALTY = 0.01

log = logging.getLogger(__name__)


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average the usable values, returning at most one row per series and UTC calendar hour."""
    hour_start = period_start("event_time", HOUR).alias("hour_start")
    per_hour = readings.filter(is_usable()).groupBy(*SERIES_KEY, hour_start)
    return per_hour.agg(F.avg("value").alias("actual_mean"))


class HourlyForecast:
    """A per-series model of level plus 24-hour seasonality, stored as a table at ``path``.

    The seasonal component is fitted by least squares after clipping spikes and sentinel values to
    the IQR fences. The level is the median deseasonalised value over the most recent hours, so it
    tracks drift and level shifts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = f"{path}/model"

    def fit(
        self, hourly_means: DataFrame, min_hours: int = 48, recent_hours: int = 36
    ) -> None:
        """Fit on ``compute_hourly_means`` output, for series with at least ``min_hours`` rows."""
        series_window = Window.partitionBy(SERIES_KEY).orderBy(F.desc("hour_start"))
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sine, cosine = _fourier_terms()
        q1 = F.col("quartiles")[0]
        q3 = F.col("quartiles")[1]
        iqr_margin = 1.5 * (q3 - q1)
        clipped = hourly_means.withColumns(
            {
                "quartiles": F.percentile("actual_mean", [0.25, 0.75]).over(
                    full_window
                ),
                "age": F.row_number().over(series_window),
                "sine": sine,
                "cosine": cosine,
            }
        ).withColumn(
            "tame", clamp(F.col("actual_mean"), q1 - iqr_margin, q3 + iqr_margin)
        )

        # Solve the normal equations for the two weights using Cramer's rule.
        moments = {
            "ss": F.var_pop("sine").over(full_window) + _RIDGE_PENALTY,
            "cc": F.var_pop("cosine").over(full_window) + _RIDGE_PENALTY,
            "sc": F.covar_pop("sine", "cosine").over(full_window),
            "sy": F.covar_pop("sine", "tame").over(full_window),
            "cy": F.covar_pop("cosine", "tame").over(full_window),
        }
        ss, cc, sc, sy, cy = map(F.col, moments)
        seasonal_fit = clipped.withColumns(moments).withColumns(
            {
                "sine_weight": (sy * cc - cy * sc) / (ss * cc - sc * sc),
                "cosine_weight": (cy * ss - sy * sc) / (ss * cc - sc * sc),
            }
        )
        recent_residual = F.when(
            F.col("age") <= recent_hours, F.col("actual_mean") - _seasonal_component()
        )
        model = seasonal_fit.groupBy(*SERIES_KEY, "sine_weight", "cosine_weight").agg(
            F.median(recent_residual).alias("level"),
            F.avg("actual_mean").alias("baseline"),
            F.count("*").alias("training_hours"),
        )
        write_and_reload(model.filter(F.col("training_hours") >= min_hours), self._path)

    def predict(self, series_hours: DataFrame) -> DataFrame:
        """Add the ``forecast`` and the training-mean ``baseline`` for each series and hour."""
        joined = series_hours.join(self.spark.read.parquet(self._path), SERIES_KEY)
        forecast = F.col("level") + _seasonal_component()
        return joined.select(
            *series_hours.columns, "baseline", forecast.alias("forecast")
        )


def backtest(
    readings: DataFrame, path: str, cutoff: datetime, end: datetime
) -> DataFrame:
    """Fit on the readings before ``cutoff`` and forecast the hours from then until ``end``.

    Writes the model, the ``forecasts`` and each type's median absolute ``errors`` under ``path``.
    """
    event_time = F.col("event_time")
    model = HourlyForecast(readings.sparkSession, path)
    model.fit(compute_hourly_means(readings.filter(event_time < cutoff)))
    holdout = compute_hourly_means(
        readings.filter((event_time >= cutoff) & (event_time < end))
    )
    forecasts = write_and_reload(model.predict(holdout), f"{path}/forecasts")
    errors = [
        F.percentile_approx(F.abs(F.col(name) - F.col("actual_mean")), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    per_type = forecasts.groupBy("device_type").agg(
        F.count("*").alias("hours"), *errors
    )
    for metrics in write_and_reload(per_type, f"{path}/errors").collect():
        log.info(
            "%s, %d held-back hours: median error %.4g, against %.4g for the mean",
            *metrics,
        )
    return forecasts


def _fourier_terms() -> tuple[Column, Column]:
    angle = F.pmod(period_index("hour_start", HOUR), F.lit(24)) * (math.tau / 24)
    return F.sin(angle), F.cos(angle)


def _seasonal_component() -> Column:
    sine, cosine = _fourier_terms()
    return F.col("sine_weight") * sine + F.col("cosine_weight") * cosine
