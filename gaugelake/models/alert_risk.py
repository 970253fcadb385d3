"""Predict the probability that a non-alerting device's next reading is an alert."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions.clock import DAY, MINUTE, SECOND
from gaugelake.functions.numbers import clamp, weighted_sum
from gaugelake.functions.readings import is_usable, severity
from gaugelake.operators.scans import lead, lag, up_to
from gaugelake.operators.slices import Slices
from gaugelake.schema import STATUSES
from gaugelake.series.instants import event_time_micros
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.tables import write_and_reload
from gaugelake.sources.workspace import materialize

_WARN = STATUSES.index("WARN")
_ALERT = STATUSES.index("ALERT")

log = logging.getLogger(__name__)


def examples(readings: DataFrame) -> DataFrame:
    """Build one example per device and non-alerting timestamp, with point-in-time features.

    ``next_time`` and ``next_is_alert`` describe the device's next timestamp, if there is one.
    """
    value = F.when(is_usable(), F.col("value")).alias("value")
    events = readings.select(
        "device_id", event_time_micros(), severity().alias("severity"), value
    )
    slices = Slices(events, ["device_id"], "micros")
    history = slices.scan(
        slices.points(
            F.max("severity").alias("severity"), F.max("value").alias("value")
        ),
        previous_severity=lag("severity"),
        previous_micros=lag("micros"),
        next_severity=lead("severity"),
        next_micros=lead("micros"),
        instants=up_to(F.sum, F.lit(1)),
        alerts=up_to(F.sum, (F.col("severity") == _ALERT).cast("int")),
        values=up_to(F.sum, F.isnotnull("value").cast("int")),
        value_sum=up_to(F.sum, "value"),
        value_squares=up_to(F.sum, F.col("value") * F.col("value")),
    )
    return history.filter(F.col("severity") != _ALERT).select(
        "device_id",
        F.timestamp_micros("micros").alias("event_time"),
        F.timestamp_micros("next_micros").alias("next_time"),
        (F.col("next_severity") == _ALERT).alias("next_is_alert"),
        *[
            feature.cast("byte").alias(name)
            for name, feature in _build_features().items()
        ],
    )


def _build_features() -> dict[str, Column]:
    """Build discretised features, limiting any dataset to a few thousand distinct vectors."""
    is_warning = F.col("severity") == _WARN
    previous_severity = F.coalesce("previous_severity", F.lit(0))
    alert_rate = (F.col("alerts") + 0.5) / (F.col("instants") + 20)
    interval = F.coalesce(F.col("micros") - F.col("previous_micros"), F.lit(DAY))
    mean = F.try_divide("value_sum", "values")
    stddev = F.sqrt(F.try_divide("value_squares", "values") - mean * mean)
    z_score = F.nanvl(F.try_divide(F.col("value") - mean, stddev), F.lit(None))
    value_level = F.rint(clamp(F.coalesce(z_score, F.lit(0.0)), -3, 4))
    return {
        "is_warning": is_warning,
        "began_warning": is_warning & (previous_severity < _WARN),
        "just_recovered": previous_severity == _ALERT,
        "log_alert_rate": F.rint(2 * F.log(F.greatest(alert_rate, F.lit(1e-4)))),
        "log_interval": F.rint(F.log2(clamp(interval, SECOND, DAY) / MINUTE)),
        "value_level": value_level,
        "is_value_high": value_level >= 3,
    }


class AlertRisk:
    """A logistic regression over ``examples``, with its weights stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._file = HadoopPath(spark, path) / "model.json"

    def fit(self, training: DataFrame) -> None:
        """Fit on labelled examples, aggregating duplicates into weights to scan the data once."""
        feature_names = list(_build_features())
        # One neutral example per class keeps the fit finite when the data has only one class.
        pseudo_examples = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit([False, True])), *[F.lit(0)] * len(feature_names), F.lit(1)
        )
        example_counts = (
            training.groupBy("next_is_alert", *feature_names)
            .count()
            .union(pseudo_examples)
        )
        weighted = materialize(example_counts).select(
            array_to_vector(F.array(*feature_names).cast("array<double>")).alias(
                "features"
            ),
            F.col("next_is_alert").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
            weighted
        )
        weights = dict(zip(feature_names, model.coefficients.toArray().tolist()))
        self._file.write_json({"intercept": model.intercept, "weights": weights})

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted alert probability to each example as ``risk``."""
        model = self._file.read_json()
        linear_term = weighted_sum(
            map(F.col, model["weights"]), model["weights"].values()
        )
        return df.withColumn(
            "risk", 1 / (1 + F.exp(-(linear_term + model["intercept"])))
        )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC, computed over the few thousand distinct scores."""
    score_counts = scored.groupBy("risk").agg(
        F.count_if("next_is_alert").alias("alerts"),
        F.count_if(~F.col("next_is_alert")).alias("calm"),
    )
    negatives_below = F.sum("calm").over(Window.orderBy("risk")) - F.col("calm") / 2
    return score_counts.withColumn("wins", F.col("alerts") * negatives_below).agg(
        F.sum("alerts").alias("alert_examples"),
        F.sum("calm").alias("calm_examples"),
        F.try_divide(F.try_divide(F.sum("wins"), F.sum("alerts")), F.sum("calm")).alias(
            "roc_auc"
        ),
    )


def backtest(readings: DataFrame, path: str, cutoff: datetime) -> DataFrame:
    """Fit on labels known before ``cutoff`` and score the examples from ``cutoff`` onwards.

    Writes the model and its holdout ``quality`` metrics under ``path``.
    """
    labelled = materialize(examples(readings).filter(F.isnotnull("next_time")))
    model = AlertRisk(readings.sparkSession, path)
    model.fit(labelled.filter(F.col("next_time") < cutoff))
    scored = model.score(labelled.filter(F.col("event_time") >= cutoff))
    metrics = write_and_reload(compute_roc_auc(scored), f"{path}/quality").first()
    log.info(
        "%s alerting and %s calm held-back examples: area under the ROC curve %s",
        *metrics,
    )
    return scored.select("device_id", "event_time", "next_is_alert", "risk")
