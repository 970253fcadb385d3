"""Find highly correlated sensors to use as substitutes or cross-checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.clock import HOUR, floor_div, to_epoch_micros
from gaugelake.functions.numbers import clamp
from gaugelake.operators.neighbours import find_nearest_neighbours
from gaugelake.schema import SERIES_KEY
from gaugelake.series.instants import select_usable_values
from gaugelake.sources.workspace import materialize

_MIN_VARIATION = 1e-6


def find_similar_series(
    readings: DataFrame,
    start: datetime,
    num_blocks: int,
    block_length: int = 6 * HOUR,
    top_n: int = 3,
) -> DataFrame:
    """Find the ``top_n`` most correlated series for each series, across all device types.

    The search is approximate, but each reported ``correlation`` is computed from the two curves.
    """
    curves = build_normalised_curves(readings, start, num_blocks, block_length)
    curves = materialize(curves.withColumn("id", F.monotonically_increasing_id()))
    series_lookup = curves.select("id", *SERIES_KEY)
    neighbour_key = [f"other_{name}" for name in SERIES_KEY]
    return (
        find_nearest_neighbours(curves, top_n)
        .join(series_lookup, "id")
        .join(series_lookup.toDF("neighbour", *neighbour_key), "neighbour")
        .select(
            *SERIES_KEY,
            "place",
            *neighbour_key,
            clamp(F.col("similarity"), -1, 1).alias("correlation"),
        )
    )


def build_normalised_curves(
    readings: DataFrame, start: datetime, num_blocks: int, block_length: int
) -> DataFrame:
    """Return each series' block means, centred and L2-normalised so dot products are correlations.

    Empty blocks are imputed with the series mean. Constant series and series with data in fewer
    than half of the blocks are excluded.
    """
    block = floor_div(F.col("micros") - to_epoch_micros(start), block_length)
    means = (
        select_usable_values(readings)
        .filter(block.between(0, num_blocks - 1))
        .groupBy(*SERIES_KEY, block.alias("block"))
        .agg(F.avg("value").alias("mean"))
    )
    series_stats = means.groupBy(SERIES_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("block", "mean"))).alias("means"),
        F.avg("mean").alias("average"),
        F.sqrt(F.var_pop("mean") * F.count("*")).alias("norm"),
        (F.max("mean") - F.min("mean")).alias("movement"),
    )
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")),
        lambda i: F.coalesce(
            (F.col("means")[i] - F.col("average")) / F.col("norm"), F.lit(0.0)
        ),
    )
    is_eligible = (2 * F.size("means") >= num_blocks) & (
        F.col("movement") > _MIN_VARIATION
    )
    return series_stats.filter(is_eligible).select(
        *SERIES_KEY, vector.cast("array<float>").alias("vector")
    )
