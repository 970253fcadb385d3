"""Numerically stable, mergeable aggregates for mean and variance.

Moments are stored as a struct of ``size`` (count), ``mean`` and ``scatter`` (M2, the sum of squared
deviations from the mean). For constant input, the mean is exactly that value and M2 is exactly 0.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def sample_stddev(value: Column | str) -> Column:
    """Aggregate like ``stddev_samp``, but return exactly 0 for constant input in any partitioning."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def aggregate_moments(value: Column) -> Column:
    """Aggregate a group's non-null values into a moments struct."""
    count = F.count(value)
    has_variance = F.min(value) < F.max(value)
    return _moments_struct(
        count,
        mean=F.when(has_variance, F.avg(value)).otherwise(F.min(value)),
        scatter=F.when(has_variance, count * F.var_pop(value)).otherwise(0.0),
    )


def moments_over_window(value: Column, window: WindowSpec) -> Column:
    """Compute the moments of the non-null values in a window.

    Window aggregates process values sequentially, so constant input has a variance of exactly 0.
    """
    count = F.count(value).over(window)
    variance = F.var_pop(value).over(window)
    return _moments_struct(
        count,
        mean=F.when(variance > 0, F.avg(value).over(window)).otherwise(
            F.min(value).over(window)
        ),
        scatter=F.coalesce(count * variance, F.lit(0.0)),
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge two moments structs (Chan, Golub and LeVeque, 1979). Either may be null."""
    count = left["size"] + right["size"]
    delta = right["mean"] - left["mean"]
    right_weight = F.try_divide(right["size"], count)
    between_scatter = delta * delta * left["size"] * right_weight
    merged = _moments_struct(
        count,
        left["mean"] + delta * right_weight,
        left["scatter"] + right["scatter"] + between_scatter,
    )
    return (
        F.when(delta.isNotNull(), merged).when(right["size"] > 0, right).otherwise(left)
    )


def merge_moments_over_window(moments: Column, window: WindowSpec) -> Column:
    """Merge partial moments over a window that expands from the start of its partition.

    Means are centered on the first non-null mean to avoid precision loss on large values.
    """
    reference_mean = F.first(moments["mean"], ignorenulls=True).over(window)
    delta = F.coalesce(moments["mean"] - reference_mean, F.lit(0.0))
    count = F.sum(moments["size"]).over(window)
    mean_delta = F.try_divide(F.sum(moments["size"] * delta).over(window), count)
    sum_squares = F.sum(moments["scatter"] + moments["size"] * delta * delta).over(
        window
    )
    return _moments_struct(
        count,
        reference_mean + mean_delta,
        F.greatest(sum_squares - count * mean_delta * mean_delta, F.lit(0.0)),
    )


def z_score(value: Column, moments: Column) -> Column:
    """Return the z-score using the sample standard deviation, or null if that is 0 or undefined."""
    stddev = F.sqrt(F.try_divide(moments["scatter"], moments["size"] - 1))
    return F.try_divide(value - moments["mean"], stddev)


def _moments_struct(count: Column, mean: Column, scatter: Column) -> Column:
    return F.struct(count.alias("size"), mean.alias("mean"), scatter.alias("scatter"))
