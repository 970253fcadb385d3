"""Deterministic stratified sampling with equal allocation per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.draws import seeded_uniform
from gaugelake.sources.workspace import materialize

_NUM_BUCKETS = 16_384


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per non-null stratum uniformly without replacement, adding ``weight``.

    Each row gets an exponentially distributed arrival time, and the earliest arrivals form the
    sample. Duplicate rows would hash to the same time, so theirs are cumulative sums of
    inter-arrival times: with ``n`` copies remaining, the next arrives at ``n`` times the base rate.
    """
    columns, strata = df.columns, list(strata)

    def draw_interarrival_time(copy_index: Column) -> Column:
        uniform = seeded_uniform(seed, "arrival", copy_index.cast("long"), *columns)
        return -F.log(uniform) / (F.col("copies") - copy_index)

    def select_earliest(candidates_df: DataFrame, arrival_time: Column) -> DataFrame:
        # Spark pushes the window group limit into each task, before shuffling by stratum.
        rank = F.row_number().over(Window.partitionBy(strata).orderBy("arrival"))
        ranked_df = candidates_df.withColumn("arrival", arrival_time).withColumn(
            "place", rank
        )
        return ranked_df.filter(F.col("place") <= size)

    prefiltered_df = _prefilter_candidates(
        df, strata, size, draw_interarrival_time(F.lit(0))
    )
    distinct_df = prefiltered_df.groupBy(*columns, "stratum_rows").agg(
        F.count("*").alias("copies")
    )
    exploded_df = select_earliest(
        distinct_df, draw_interarrival_time(F.lit(0))
    ).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
    )
    copy_window = Window.partitionBy(columns).orderBy("copy")
    sampled_df = select_earliest(
        exploded_df, F.sum(draw_interarrival_time(F.col("copy"))).over(copy_window)
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sampled_df.select(*columns, "stratum_rows", weight.alias("weight"))


def _prefilter_candidates(
    df: DataFrame, strata: list[str], size: int, arrival_time: Column
) -> DataFrame:
    """Drop rows past an arrival-time cutoff to avoid shuffling them, and add ``stratum_rows``.

    More than twice the sample size is expected before the cutoff, so the probability of keeping too
    few rows is below 1e-30. A row's duplicate count is at most its hash bucket's row count, which
    gives a lower bound on its arrival time.
    """
    hashed_df = df.withColumn(
        "bucket", F.pmod(F.hash(*df.columns), F.lit(_NUM_BUCKETS))
    )
    buckets_df = hashed_df.groupBy(*strata, "bucket").agg(F.count("*").alias("copies"))
    counts_df = buckets_df.withColumn(
        "stratum_rows", F.sum("copies").over(Window.partitionBy(strata))
    )
    candidate_fraction = (2 * size + 100) / F.col("stratum_rows")
    is_candidate = (candidate_fraction >= 1) | (
        arrival_time < -F.log1p(-candidate_fraction)
    )
    return hashed_df.join(materialize(counts_df), [*strata, "bucket"]).filter(
        is_candidate
    )
