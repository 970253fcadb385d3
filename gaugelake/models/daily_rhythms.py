"""Cluster devices by the daily seasonality of their values."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, period_index
from gaugelake.functions.draws import seeded_uniform
from gaugelake.functions.numbers import constant_vector, vector_sum
from gaugelake.functions.readings import is_usable
from gaugelake.schema import SERIES_KEY
from gaugelake.sources.paths import HadoopPath

BLOCK_COLUMNS = [f"block_{index}" for index in range(6)]

_MIN_STDDEV = 1e-6
_SAMPLE_SIZE = 2_000
_NUM_STARTS = 24
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 0.001


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each series' means over the six four-hour blocks of the UTC day, as z-scores.

    Constant series and series with a missing block are excluded.
    """
    block = F.pmod(period_index("event_time", 4 * HOUR), F.lit(len(BLOCK_COLUMNS)))
    means = (
        readings.filter(is_usable())
        .withColumn("block", block)
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            *[
                F.avg(F.when(F.col("block") == index, F.col("value"))).alias(name)
                for index, name in enumerate(BLOCK_COLUMNS)
            ],
        )
        .withColumn("average", sum(map(F.col, BLOCK_COLUMNS)) / len(BLOCK_COLUMNS))
    )
    centred = {name: F.col(name) - F.col("average") for name in BLOCK_COLUMNS}
    stddev = F.sqrt(
        sum(value * value for value in centred.values()) / len(BLOCK_COLUMNS)
    )
    non_constant = means.withColumn("deviation", stddev).filter(
        F.col("deviation") >= _MIN_STDDEV
    )
    z_scores = [
        (value / F.col("deviation")).alias(name) for name, value in centred.items()
    ]
    return non_constant.select(*SERIES_KEY, "reading_count", *z_scores)


class RhythmClusters:
    """K-means over ``build_daily_profiles`` output, with its centres stored at ``path``.

    MLlib's k-means uses a single initialisation that depends on the partitioning. This model draws
    a bounded weighted sample (Bachem et al., "Lightweight Coresets", 2018), tries multiple
    initialisations on it and refines the best on all profiles, so clustering is deterministic for
    a given seed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._file = HadoopPath(spark, path) / "centres.json"

    def fit(
        self,
        profiles: DataFrame,
        num_clusters: int = 4,
        seed: int = 0,
        max_steps: int = _MAX_ITERATIONS,
    ) -> None:
        """Fit and save at most ``num_clusters`` centres from materialized profiles.

        Raises if more than 0.1% of profiles still change cluster after ``max_steps`` iterations.
        """
        profile_count = profiles.count()
        assignment_centres = means = np.empty((0, len(BLOCK_COLUMNS)))
        if profile_count:
            points, weights = _draw_weighted_sample(profiles, profile_count, seed)
            initial_centres = _fit_initial_centres(
                points, weights, num_clusters, np.random.default_rng(seed)
            )
            assignment_centres, means = _refine_centres(
                profiles,
                initial_centres,
                _CONVERGENCE_TOLERANCE * profile_count,
                max_steps,
            )
        self._file.write_json(
            {"assign_by": assignment_centres.tolist(), "centres": means.tolist()}
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each profile's ``cluster`` and its ``distance`` from the cluster mean."""
        model = self._file.read_json()
        assigned = profiles.withColumn(
            "cluster", _nearest_centre_index(np.array(model["assign_by"]))
        )
        squared_distance = F.get(
            _squared_distances(np.array(model["centres"])), "cluster"
        )
        distance = F.sqrt(squared_distance).alias("distance")
        return assigned.select(*SERIES_KEY, "reading_count", "cluster", distance)


def _squared_distances(centres: np.ndarray) -> Column:
    profile = F.array(*BLOCK_COLUMNS)
    squared_distances = [
        vector_sum(
            F.zip_with(profile, constant_vector(centre), lambda a, b: (a - b) * (a - b))
        )
        for centre in centres
    ]
    return F.array(*squared_distances).cast("array<double>")


def _nearest_centre_index(centres: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centres),
        lambda squared_distance, index: F.struct(
            squared_distance, index.alias("index")
        ),
    )
    return F.array_min(indexed_distances)["index"]


def _draw_weighted_sample(
    profiles: DataFrame, profile_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct sampled profiles and their weights, oversampling those far from the mean."""
    *mean, variance = profiles.agg(
        *map(F.avg, BLOCK_COLUMNS), sum(map(F.var_pop, BLOCK_COLUMNS))
    ).first()
    importance = (
        _squared_distances(np.array([mean]))[0] / variance if variance else F.lit(1.0)
    )
    probability = F.least(
        _SAMPLE_SIZE * (1 + importance) / (2 * profile_count), F.lit(1.0)
    )
    sampled = profiles.filter(seeded_uniform(seed, "start", *SERIES_KEY) < probability)
    rounded = [F.round(name, 9) for name in BLOCK_COLUMNS]
    coreset = np.array(
        sorted(sampled.groupBy(rounded).agg(F.sum(1 / probability)).collect())
    )
    return coreset[:, :-1], coreset[:, -1]


def _refine_centres(
    profiles: DataFrame, means: np.ndarray, max_reassignments: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all profiles; return the last assignment centres and cluster means."""
    for _ in range(max_steps):
        centres = means
        cluster_means = profiles.groupBy(
            _nearest_centre_index(centres).alias("group")
        ).agg(*map(F.avg, BLOCK_COLUMNS))
        means = np.array(sorted(cluster_means.collect()))[:, 1:]
        if len(means) == len(centres):
            if (
                profiles.filter(
                    _nearest_centre_index(centres) != _nearest_centre_index(means)
                ).count()
                <= max_reassignments
            ):
                return centres, means
    raise ArithmeticError(f"the clusters did not converge in {max_steps} steps")


def _fit_initial_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the sorted centres of the lowest-cost weighted k-means run on a sample."""
    if len(points) <= num_clusters:
        return points
    initialisations = [
        _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        for _ in range(_NUM_STARTS)
    ]
    _, best = min(
        (_run_lloyd(points, weights, centres) for centres in initialisations),
        key=lambda fit: fit[0],
    )
    return best[np.lexsort(best.T[::-1])]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres by weighted squared distance to the nearest centre chosen so far."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    while len(centres) < num_clusters:
        squared_distances = [((points - centre) ** 2).sum(axis=1) for centre in centres]
        sampling_weights = weights * np.min(squared_distances, axis=0)
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on a sample until the cost stops decreasing."""
    cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        assignment_costs = (centres**2).sum(axis=1) - 2 * points @ centres.T
        previous_cost = cost
        cost = weights @ assignment_costs.min(axis=1)
        if cost >= previous_cost:
            break
        membership = (
            assignment_costs.argmin(axis=1) == np.arange(len(centres))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return cost, centres
