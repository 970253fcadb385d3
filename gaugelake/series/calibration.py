"""Estimate each sensor's calibration offset relative to other sensors of the same type."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.numbers import constant_vector, vector_sum
from gaugelake.functions.readings import is_usable
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.workspace import cached, materialize

_DAY_KEY = ["device_type", "event_date"]
_RELATIVE_TOLERANCE = 1e-11
# In exact arithmetic, conjugate gradient would need at most one iteration per unknown.
_ITERATIONS_PER_UNKNOWN = 10


def estimate_calibration_offsets(readings: DataFrame) -> DataFrame:
    """Return each series' mean, adjusted for which days it reported on.

    A series' daily mean is modelled as a daily level for its device type plus a per-series offset,
    fitted by least squares with a unit ridge penalty on the offsets. For fixed levels the optimal
    offset is ``sum(mean - level) / (days + 1)``, which leaves a linear system in the levels alone:
    one unknown per type and calendar day, regardless of fleet size. Spark computes the
    matrix-vector products.
    """
    spark = readings.sparkSession
    usable_df = readings.filter(is_usable())
    daily_means_df = materialize(
        usable_df.groupBy(*SERIES_KEY, "event_date").agg(F.avg("value").alias("mean"))
    )
    daily_totals = daily_means_df.groupBy(_DAY_KEY).agg(
        F.count("*").alias("cells"), F.sum("mean").alias("total")
    )
    daily_totals = daily_totals.toArrow()
    indexed_df = spark.createDataFrame(
        daily_totals.append_column("day", pa.array(range(len(daily_totals)), "int32"))
    )
    type_window = Window.partitionBy("device_type")
    type_mean = F.sum("total").over(type_window) / F.sum("cells").over(type_window)
    day_lookup_df = indexed_df.select(*_DAY_KEY, "day", type_mean.alias("type_mean"))
    centred_df = daily_means_df.join(day_lookup_df, _DAY_KEY).withColumn(
        "excess", F.col("mean") - F.col("type_mean")
    )
    series_df = materialize(
        centred_df.groupBy(*SERIES_KEY, "type_mean").agg(
            F.sort_array(F.collect_list(F.struct("day", "excess"))).alias("cells")
        )
    )
    levels = _fit_daily_levels(series_df, daily_totals["cells"].to_numpy())
    residual_sum = vector_sum(F.col("cells.excess")) - _sum_at_indexes(
        levels, F.col("cells.day")
    )
    return series_df.select(
        *SERIES_KEY,
        F.size("cells").cast("long").alias("day_count"),
        "type_mean",
        (F.col("type_mean") + residual_sum / (F.size("cells") + 1)).alias(
            "adjusted_mean"
        ),
    )


def _fit_daily_levels(series_df: DataFrame, series_per_day: np.ndarray) -> np.ndarray:
    """Solve for the daily levels at which each day's residuals sum to zero."""
    initial_offset = vector_sum(F.col("cells.excess")) / (F.size("cells") + 1)
    residuals_df = series_df.withColumn("offset", initial_offset).select(
        F.inline("cells"), "offset"
    )
    rhs = _sum_per_day(residuals_df, F.col("excess") - F.col("offset"))
    # Most series report on the same days, so compute the products once per distinct set of days.
    with cached(
        series_df.groupBy(F.col("cells.day").alias("days")).count()
    ) as patterns_df:

        def matvec(levels: np.ndarray) -> np.ndarray:
            contribution = (
                F.col("count")
                * _sum_at_indexes(levels, F.col("days"))
                / (F.size("days") + 1)
            )
            contributions_df = patterns_df.withColumn("pull", contribution).select(
                F.explode("days").alias("day"), "pull"
            )
            return series_per_day * levels - _sum_per_day(
                contributions_df, F.col("pull")
            )

        return _conjugate_gradient(matvec, rhs, series_per_day)


def _sum_at_indexes(vector: np.ndarray, indexes: Column) -> Column:
    values = constant_vector(vector)
    return vector_sum(F.transform(indexes, lambda index: F.get(values, index)))


def _sum_per_day(df: DataFrame, term: Column) -> np.ndarray:
    sums = df.groupBy("day").agg(F.sum(term).alias("sum")).toArrow()
    return sums.sort_by("day")["sum"].to_numpy()


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system, given a diagonal approximation as ``preconditioner``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    remaining_iterations = _ITERATIONS_PER_UNKNOWN * len(rhs)
    while error > _RELATIVE_TOLERANCE**2 * initial_error:
        if (remaining_iterations := remaining_iterations - 1) < 0:
            raise ArithmeticError(
                "the daily levels of the calibration did not converge"
            )
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + (error / previous_error) * direction
    return solution
