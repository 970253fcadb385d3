"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.scans import (
    GroupOrdering,
    agg_after,
    agg_before,
    agg_over_group,
    up_to,
)
from gaugelake.operators.slices import Slices


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per non-empty group, with a column per entry of ``percentiles`` (1 to 100).

    Uses the nearest-rank method: percentile ``p`` of ``n`` ascending values is the value at rank
    ``ceil(p * n / 100)``, so 50 gives the lower median. Nulls are ignored.

    Spark's built-in ``percentile`` holds all of a group's distinct values in one buffer. Instead,
    this counts the rows in each slice of a skewed group and shuffles only the slices that contain
    a requested rank.
    """
    slices = Slices(
        df.filter(F.isnotnull(value_col)).select(*keys, value_col), keys, value_col
    )
    one, group_size = F.lit(1), F.col("size")
    counted_df = slices.scan_other_slices(
        below=agg_before(F.sum, one),
        above=agg_after(F.sum, one),
        size=agg_over_group(F.sum, one),
    )
    count_below = F.coalesce("below", F.lit(0))
    count_above = F.coalesce("above", F.lit(0))

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return 100 * rank >= percentile * group_size

    is_slice_needed = group_size.isNull()
    for percentile in percentiles.values():
        is_slice_needed |= ~reaches_percentile(
            count_below, percentile
        ) & reaches_percentile(group_size - count_above, percentile)
    histogram_df = slices.points(
        F.count("*").alias("copies"),
        also_by=["below", "size"],
        of=counted_df.filter(is_slice_needed),
    )
    row_ordering = GroupOrdering(slices.group, value_col)
    ranked_df = histogram_df.withColumns(
        {
            "place": count_below + up_to(F.sum, "copies").within(row_ordering),
            "size": F.coalesce(
                group_size, agg_over_group(F.sum, "copies").within(row_ordering)
            ),
        }
    )
    candidate_values = {
        name: F.when(reaches_percentile(F.col("place"), percentile), F.col(value_col))
        for name, percentile in percentiles.items()
    }
    return slices.folded(ranked_df, F.min, candidate_values)
