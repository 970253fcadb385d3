"""Row numbers and running totals for groups of any size, using only DataFrame operations.

A window partitioned by group would send a large group to a single task. Instead, rows are evenly
range-partitioned by sort key, and each partition is offset by the group's total in the preceding
partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.tables import null_safe_join, materialise_lookup
from gaugelake.sources.workspace import materialize


def with_row_index(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index per group, sorted by ``order_cols``. Ties break arbitrarily."""
    partitioned = _range_partition(df, group_col, order_cols)
    partition_stats = partitioned.groupBy(group_col, "_range").agg(
        F.count("*").alias("_amount"), F.min("_place").alias("_first")
    )
    offsets = partition_stats.select(
        group_col,
        "_range",
        (_partition_offset(group_col) - F.col("_first")).alias("_shift"),
    )
    joined = null_safe_join(
        partitioned, materialise_lookup(offsets), [group_col, "_range"]
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows. Ties break arbitrarily."""
    partitioned = _range_partition(df, group_col, order_cols)
    partition_stats = partitioned.groupBy(group_col, "_range").agg(
        F.sum(value_col).alias("_amount")
    )
    offsets = partition_stats.select(
        group_col, "_range", _partition_offset(group_col).alias("_shift")
    )
    running_total = F.sum(value_col).over(
        Window.partitionBy(group_col, "_range").orderBy("_place")
    )
    joined = null_safe_join(
        partitioned, materialise_lookup(offsets), [group_col, "_range"]
    )
    return joined.select(
        *df.columns,
        (running_total - F.col(value_col) + F.col("_shift")).alias(output_col)
    )


def _range_partition(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add partition ID ``_range`` and increasing ID ``_place``, materialized for stable retries."""
    salted = materialize(df.withColumn("_salt", F.monotonically_increasing_id()))
    partitioned = salted.repartitionByRange(
        group_col, *order_cols, "_salt"
    ).sortWithinPartitions(group_col, *order_cols)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.drop("_salt").withColumns(position_cols))


def _partition_offset(group_col: str) -> Column:
    return F.sum("_amount").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_amount")
