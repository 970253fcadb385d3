"""Consecutive row numbers without a single-partition sort."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.sources.workspace import materialize

# monotonically_increasing_id stores the row offset in this many low bits, below the partition ID.
_ROW_INDEX_BITS = 33


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the current row order.

    Rows are numbered within each partition, then offset by the row count of all earlier partitions.
    The local IDs are materialized first so that a task retry cannot assign different ones.
    """
    indexed_df = materialize(df.withColumn(index_col, F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("task", F.shiftright(index_col, _ROW_INDEX_BITS))
    partition_sizes = indexed_df.groupBy("task").count().toArrow().sort_by("task")
    partition_ids = partition_sizes["task"].to_numpy()
    counts = partition_sizes["count"].to_numpy()
    offsets = pa.table(
        {
            "task": partition_ids,
            "shift": counts.cumsum() - counts - (partition_ids << _ROW_INDEX_BITS),
        }
    )
    offsets_df = F.broadcast(df.sparkSession.createDataFrame(offsets))
    joined_df = indexed_df.join(offsets_df, "task")
    return joined_df.select(
        *df.columns, (F.col(index_col) + F.col("shift")).alias(index_col)
    )
