"""Outlier-robust baseline mean and standard deviation for each series."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.moments import sample_stddev
from gaugelake.functions.readings import is_usable
from gaugelake.operators.slices import get_rows_per_slice
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.workspace import materialize, release

_BASELINE_SCHEMA = (
    "kept_count long, passes int, baseline_mean double, baseline_stddev double"
)


def compute_sigma_clipped_baselines(
    readings: DataFrame, max_z: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of each series using iterative sigma clipping.

    Each pass drops values more than ``max_z`` standard deviations from the mean of the remaining
    values, until no outliers are left or ``max_passes`` is reached. Series with a small row count
    run all passes in one task after a single shuffle. Sensors have a fixed resolution, so most
    large series become small once reduced to value counts. The rest stay distributed and take one
    aggregation per pass.
    """
    values = readings.where(is_usable()).select(
        *SERIES_KEY, "value", F.lit(1).alias("copies")
    )
    clip_in_tasks = partial(_sigma_clip_in_tasks, max_z=max_z, max_passes=max_passes)
    large_series = _find_large_series(values)
    if large_series.isEmpty():
        baselines = clip_in_tasks(values)
    else:
        large_series_values = values.join(large_series, SERIES_KEY, "semi")
        histogram = materialize(
            large_series_values.groupBy(*SERIES_KEY, "value").agg(
                F.count("*").alias("copies")
            )
        )
        high_cardinality = _find_large_series(histogram)
        in_task_values = values.join(large_series, SERIES_KEY, "anti").union(
            histogram.join(high_cardinality, SERIES_KEY, "anti")
        )
        baselines = materialize(clip_in_tasks(in_task_values))
        if not high_cardinality.isEmpty():
            distributed_values = materialize(
                values.join(high_cardinality, SERIES_KEY, "semi")
            )
            distributed_baselines = _sigma_clip_by_aggregation(
                distributed_values, max_z, max_passes
            )
            baselines = baselines.union(distributed_baselines.select(baselines.columns))
    return baselines.select(
        *SERIES_KEY,
        "kept_count",
        (F.col("reading_count") - F.col("kept_count")).alias("dropped_count"),
        F.col("passes").alias("rounds"),
        "baseline_mean",
        "baseline_stddev",
    )


def _find_large_series(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy(SERIES_KEY)
        .count()
        .where(F.col("count") > get_rows_per_slice(rows))
    )


def _sigma_clip_in_tasks(rows: DataFrame, max_z: float, max_passes: int) -> DataFrame:
    @F.pandas_udf(_BASELINE_SCHEMA)
    def compute_baseline(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*series, max_z, max_passes) for series in zip(values, weights)]
        )

    per_series = rows.groupBy(SERIES_KEY).agg(
        F.sum("copies").alias("reading_count"),
        F.collect_list(F.struct("value", "copies")).alias("rows"),
    )
    clipped = per_series.withColumn(
        "baseline", compute_baseline("rows.value", "rows.copies")
    )
    return clipped.select(*SERIES_KEY, "reading_count", "baseline.*")


def _sigma_clip(
    values: np.ndarray, weights: np.ndarray, max_z: float, max_passes: int
) -> tuple:
    passes = 0
    while values.min() < values.max():
        count = weights.sum()
        mean = weights @ values / count
        stddev = np.sqrt(weights @ (values - mean) ** 2 / (count - 1))
        is_outlier = (values < mean - max_z * stddev) | (values > mean + max_z * stddev)
        if passes == max_passes or not is_outlier.any():
            return count, passes, mean, stddev
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        passes = passes + 1
    return weights.sum(), passes, values[0], 0.0 if weights.sum() > 1 else None


def _sigma_clip_by_aggregation(
    values: DataFrame, max_z: float, max_passes: int
) -> DataFrame:
    """Sigma-clip each series using one distributed aggregation per pass.

    The retained values always form an interval, so only its bounds are carried between passes.
    """
    max_deviation = max_z * F.col("baseline_stddev")
    low = F.col("baseline_mean") - max_deviation
    high = F.col("baseline_mean") + max_deviation
    min_value = F.col("least")
    max_value = F.col("greatest")
    has_outliers = (
        (min_value < max_value)
        & ~F.isnan(low)
        & ((min_value < low) | (max_value > high))
    )
    initial_columns = {"reading_count": F.col("kept_count"), "passes": F.lit(0)}
    state = materialize(_compute_baseline_stats(values).withColumns(initial_columns))
    for passes in range(1, max_passes + 1):
        if state.where(has_outliers).isEmpty():
            break
        bounds = state.where(has_outliers).select(
            *SERIES_KEY,
            "reading_count",
            F.greatest(min_value, low).alias("low"),
            F.least(max_value, high).alias("high"),
        )
        is_in_bounds = F.col("value").between(F.col("low"), F.col("high"))
        clipped = _compute_baseline_stats(
            values.join(bounds, SERIES_KEY).where(is_in_bounds), "reading_count"
        )
        next_state = state.where(~has_outliers).unionByName(
            clipped.withColumn("passes", F.lit(passes))
        )
        previous_state = state
        state = materialize(next_state)
        release(previous_state)
    return state


def _compute_baseline_stats(values: DataFrame, *extra_keys: str) -> DataFrame:
    return values.groupBy(*SERIES_KEY, *extra_keys).agg(
        F.count("*").alias("kept_count"),
        F.avg("value").alias("baseline_mean"),
        sample_stddev("value").alias("baseline_stddev"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
