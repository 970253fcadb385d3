"""Robust per-group distances via minimum covariance determinant (MCD), using DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-fraction subset of a group's points with
the smallest covariance determinant. It is computed by concentration steps (Rousseeuw and Van
Driessen, 1999) starting from the medians: select the points closest to the current estimate, then
refit. A variance floor keeps the estimate defined when a feature is constant for most points
(Boudt et al., 2020).

Each step is a single pass over all points. Moments are aggregated by group and narrow distance bin,
so few rows are shuffled regardless of group size.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.tables import materialise_lookup

_BINS_PER_DOUBLING = 16
_LOG_DETERMINANT_TOLERANCE = 0.05

log = logging.getLogger(__name__)


def robust_estimates(
    points: DataFrame,
    group_col: str,
    min_stddevs: Mapping[str, float],
    support_fraction: float = 0.75,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate each group's location ``centre_i`` and covariance Cholesky factor ``root_i_j``.

    ``min_stddevs`` maps each feature column to its minimum standard deviation. Features must be
    non-null and quantized, because exact medians are computed.
    """
    if not 0.5 <= support_fraction < 1 or min(min_stddevs.values()) <= 0:
        raise ValueError(
            "support must be from 0.5 to below 1, and spreads must be positive"
        )
    features = list(min_stddevs)
    stddev_floors = list(min_stddevs.values())
    medians = points.groupBy(group_col).agg(
        *(F.median(name).alias(f"centre_{i}") for i, name in enumerate(features)),
        *(F.lit(0.0).alias(f"scatter_{i}_{j}") for i, j in _lower_triangle(features)),
    )
    estimates = materialise_lookup(_with_cholesky_factor(medians, stddev_floors))
    for _ in range(max_steps):
        scored = with_distances(points, estimates, group_col, features)
        estimates = materialise_lookup(
            _with_cholesky_factor(
                _concentration_step(scored, group_col, features, support_fraction),
                stddev_floors,
            )
        )
        change = F.abs(F.col("log_determinant") - F.col("previous"))
        if estimates.filter(change > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            return estimates
    log.warning(
        "some covariance estimates were still changing after %d steps", max_steps
    )
    return estimates


def with_distances(
    points: DataFrame, estimates: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Add each point's Mahalanobis ``distance``, which is null if its group has no estimate."""
    whitened = points.join(estimates, group_col, "left")
    for i, name in enumerate(features):
        substitution_terms = "".join(f" - root_{i}_{j} * z_{j}" for j in range(i))
        whitened = whitened.selectExpr(
            "*", f"({name} - centre_{i}{substitution_terms}) / root_{i}_{i} AS z_{i}"
        )
    squared_distance = F.expr(
        " + ".join(f"z_{i} * z_{i}" for i in range(len(features)))
    )
    return whitened.select(
        *points.columns, "log_determinant", F.sqrt(squared_distance).alias("distance")
    )


def consistency_factor(dimensions: int, support_fraction: float) -> float:
    """Return the factor that corrects the covariance of the central fraction of Gaussian data."""
    resolution = 10_000
    scaled_quantile = bisect_left(
        range(1000 * resolution),
        support_fraction,
        key=lambda x: _chi2_cdf(x / resolution, dimensions),
    )
    return support_fraction / _chi2_cdf(scaled_quantile / resolution, dimensions + 2)


def _concentration_step(
    scored: DataFrame, group_col: str, features: Sequence[str], support_fraction: float
) -> DataFrame:
    """Compute moments of each group's closest points, giving the boundary bin partial weight."""
    pairs = _lower_triangle(features)
    terms = {f"centre_{i}": name for i, name in enumerate(features)}
    terms |= {f"product_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in pairs}
    distance_bin = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("distance") + 0.1)).alias(
        "ring"
    )
    bins = scored.groupBy(group_col, "log_determinant", distance_bin).agg(
        F.count("*").alias("points"),
        *(F.expr(f"sum({t}) AS {name}") for name, t in terms.items()),
    )
    group_window = Window.partitionBy(group_col)
    preceding_count = F.sum("points").over(group_window.orderBy("ring")) - F.col(
        "points"
    )
    remaining_count = (
        F.ceil(support_fraction * F.sum("points").over(group_window)) - preceding_count
    )
    support_bins = bins.withColumn(
        "part", F.least(remaining_count / F.col("points"), F.lit(1.0))
    ).filter("part > 0")
    means = support_bins.groupBy(
        group_col, F.col("log_determinant").alias("previous")
    ).agg(
        *(
            F.expr(f"sum(part * {name}) / sum(part * points) AS {name}")
            for name in terms
        )
    )
    factor = consistency_factor(len(features), support_fraction)
    return means.selectExpr(
        group_col,
        "previous",
        *(f"centre_{i}" for i in range(len(features))),
        *(
            f"{factor}D * (product_{i}_{j} - centre_{i} * centre_{j}) AS scatter_{i}_{j}"
            for i, j in pairs
        ),
    )


def _with_cholesky_factor(
    moments: DataFrame, stddev_floors: Sequence[float]
) -> DataFrame:
    """Add variance floors to the covariance diagonal and replace the matrix with its Cholesky factor."""
    entries = []
    for i, j in _lower_triangle(stddev_floors):
        residual = f"scatter_{i}_{j}" + "".join(
            f" - root_{i}_{k} * root_{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({residual} + {stddev_floors[i] ** 2}D)"
            if i == j
            else f"({residual}) / root_{j}_{j}"
        )
        entries.append(f"{entry} AS root_{i}_{j}")
    diagonal_product = " * ".join(f"root_{i}_{i}" for i in range(len(stddev_floors)))
    factorised = moments.selectExpr(
        "*", *entries, f"2 * ln({diagonal_product}) AS log_determinant"
    )
    return factorised.drop(
        *(f"scatter_{i}_{j}" for i, j in _lower_triangle(stddev_floors))
    )


def _lower_triangle(features: Sequence) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(features)) for j in range(i + 1)]


def _chi2_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF with ``dof`` degrees of freedom."""
    if dof <= 2:
        return math.erf(math.sqrt(x / 2)) if dof == 1 else -math.expm1(-x / 2)
    half_dof = dof / 2
    return _chi2_cdf(x, dof - 2) - (x / 2) ** (half_dof - 1) * math.exp(
        -x / 2
    ) / math.gamma(half_dof)
