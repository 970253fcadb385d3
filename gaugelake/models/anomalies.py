"""Unsupervised anomaly detection on daily device activity."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, date_of_day, period_index
from gaugelake.functions.numbers import weighted_sum
from gaugelake.functions.readings import is_alert, is_finite, is_usable
from gaugelake.operators.parsing import parse_payloads
from gaugelake.operators.periods import find_plausible_period
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.workspace import materialize

SIGNALS = [
    "volume",
    "coverage",
    "level",
    "spread",
    "alerts",
    "warnings",
    "unusable",
    "rejects",
]

_DEVICE_DAY_KEY = ["device_id", "day"]
# Signals measured as a fraction of the day's messages, mapped to their count columns.
_RATE_SIGNAL_COLUMNS = {
    "alerts": "alert_count",
    "warnings": "warn_count",
    "unusable": "unusable_count",
    "rejects": "rejected_count",
}
_COUNT_COLUMNS = ["reading_count", "active_hours", *_RATE_SIGNAL_COLUMNS.values()]
# The 99th percentile of the Mahalanobis distance for eight normally distributed signals.
_MAX_INLIER_DISTANCE = 4.5
# Prevents small changes in a signal that is almost always zero from scoring as anomalies.
_MIN_VARIANCE = 0.01


def compute_daily_signals(readings: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Compute the eight ``SIGNALS`` per device and day, as deviations from the device's medians.

    The signals are dimensionless, so one model covers all device types. Days without messages are
    included from a device's first day to the fleet's last, but are excluded from the medians.
    """
    daily_stats = _fill_missing_days(
        materialize(
            _aggregate_daily_activity(readings).join(
                _rejects(dead_letters), _DEVICE_DAY_KEY, "full"
            )
        )
    )
    message_count = F.col("reading_count") + F.col("rejected_count")
    metrics = {
        "volume": F.log1p("reading_count"),
        "coverage": F.log1p("active_hours"),
        "level": F.col("mean_value"),
        "spread": F.col("stddev_value"),
        **{
            signal: F.sqrt(F.col(count_col) / (message_count + 1))
            for signal, count_col in _RATE_SIGNAL_COLUMNS.items()
        },
    }
    device_window = Window.partitionBy("device_id")
    baselines = {
        f"usual_{signal}": F.median(F.when(message_count > 0, F.col(signal))).over(
            device_window
        )
        for signal in SIGNALS
    }
    deviations = {
        signal: F.col(signal) - F.col(f"usual_{signal}") for signal in SIGNALS
    }
    deviations["level"] = F.asinh(F.try_divide(deviations["level"], "usual_spread"))
    deviations["spread"] = F.log(0.99 * F.try_divide("spread", "usual_spread") + 0.01)
    normalised = (
        daily_stats.withColumns(metrics).withColumns(baselines).withColumns(deviations)
    )
    signals = [
        F.when(is_finite(name), F.col(name)).otherwise(0.0).alias(name)
        for name in SIGNALS
    ]
    return normalised.select(
        *_DEVICE_DAY_KEY, "reading_count", "alert_count", "rejected_count", *signals
    )


class AnomalyModel:
    """A fleet-wide anomaly detector based on Mahalanobis distance, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._file = HadoopPath(spark, path) / "model.json"

    def fit(self, daily_signals: DataFrame) -> None:
        """Fit on materialized ``compute_daily_signals`` output, then refit without outliers."""
        initial_model = _fit_model(daily_signals)
        self._file.write_json(
            _fit_model(
                daily_signals.filter(
                    _mahalanobis_distance(initial_model) <= _MAX_INLIER_DISTANCE
                )
            )
        )

    def score(self, daily_signals: DataFrame) -> DataFrame:
        """Add the anomaly ``score`` and the ``main_signal``, which has the largest absolute z-score."""
        model = self._file.read_json()
        stddevs = np.sqrt(np.diag(model["covariance"]))
        abs_z_scores = [
            F.struct(
                F.abs((F.col(name) - mean) / float(stddev)), F.lit(name).alias("name")
            )
            for name, mean, stddev in zip(SIGNALS, model["means"], stddevs)
        ]
        return daily_signals.withColumns(
            {
                "score": _mahalanobis_distance(model),
                "main_signal": F.greatest(*abs_z_scores)["name"],
            }
        )


def get_top_anomalies(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-scoring devices per day, ranked from 1 in ``place``."""
    rank_window = Window.partitionBy("day").orderBy(F.desc("score"), "device_id")
    top = scored.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    count_columns = ["reading_count", "alert_count", "rejected_count"]
    return top.select(
        "day", "place", "device_id", "score", "main_signal", *count_columns
    )


def _aggregate_daily_activity(readings: DataFrame) -> DataFrame:
    hour = F.pmod(period_index("event_time", HOUR), F.lit(24)).cast("int")
    value = F.when(is_usable(), F.col("value"))
    return readings.groupBy("device_id", F.col("event_date").alias("day")).agg(
        F.count("*").alias("reading_count"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias(
            "active_hours"
        ),
        F.count_if(is_alert()).alias("alert_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        (F.count("*") - F.count(value)).alias("unusable_count"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
    )


def _rejects(dead_letters: DataFrame) -> DataFrame:
    with_device_id = parse_payloads(dead_letters).filter(F.col("device_id") != "")
    per_day = with_device_id.groupBy("device_id", F.col("rejected_date").alias("day"))
    return per_day.agg(F.count("*").alias("rejected_count"))


def _fill_missing_days(daily_stats: DataFrame) -> DataFrame:
    """Add zero-count rows for missing days after a device's first, within the fleet's date range."""
    epoch_day = F.unix_date("day")
    first_day, last_day = find_plausible_period(daily_stats, epoch_day)
    next_active_day = F.lead(epoch_day).over(
        Window.partitionBy("device_id").orderBy("day")
    )
    start = F.greatest(epoch_day + 1, F.lit(first_day))
    end = F.least(next_active_day - 1, F.lit(last_day))
    gaps = daily_stats.select(
        "device_id", F.when(start <= end, F.sequence(start, end)).alias("days")
    )
    missing_days = gaps.select(
        "device_id", F.explode(F.transform("days", date_of_day)).alias("day")
    )
    return daily_stats.unionByName(missing_days, allowMissingColumns=True).fillna(
        0, _COUNT_COLUMNS
    )


def _fit_model(daily_signals: DataFrame) -> dict:
    rows, columns = np.triu_indices(len(SIGNALS))
    products = [
        F.col(SIGNALS[row]) * F.col(SIGNALS[column])
        for row, column in zip(rows, columns)
    ]
    averages = np.array(
        daily_signals.agg(*map(F.avg, [*SIGNALS, *products])).first(), dtype=float
    )
    means, moments = np.split(np.nan_to_num(averages), [len(SIGNALS)])
    moment_matrix = np.empty((len(SIGNALS), len(SIGNALS)))
    moment_matrix[rows, columns] = moment_matrix[columns, rows] = moments
    covariance = (
        moment_matrix - np.outer(means, means) + _MIN_VARIANCE * np.eye(len(SIGNALS))
    )
    return {
        "signals": SIGNALS,
        "means": means.tolist(),
        "covariance": covariance.tolist(),
    }


def _mahalanobis_distance(model: dict) -> Column:
    centred = [F.col(name) - mean for name, mean in zip(SIGNALS, model["means"])]
    whitening = np.linalg.inv(np.linalg.cholesky(model["covariance"]))
    whitened = [
        weighted_sum(centred[: row + 1], whitening[row]) for row in range(len(SIGNALS))
    ]
    return F.sqrt(sum(component**2 for component in whitened))
