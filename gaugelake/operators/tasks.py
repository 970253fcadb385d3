"""Helpers that scale the shuffle partition count with the row count.

Spark shuffles any input into at most ``spark.sql.shuffle.partitions`` partitions, so the data each
task sorts or aggregates grows with the input. Here larger inputs get more partitions instead.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugelake.session import session_defaults

TASK_ROWS_SETTING = "spark.gaugelake.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Approximate compressed size of a key, a timestamp and a few numeric columns.
BYTES_PER_ROW = 16

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def estimate_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Estimate the partitions needed in full task waves, or None if Spark's default suffices."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    required_partitions = row_count / _get_rows_per_task(spark)
    if required_partitions <= min(shuffle_partitions, cores):
        return None
    return max(shuffle_partitions, cores * math.ceil(required_partitions / cores))


def dealt(df: DataFrame, keys: Sequence[str], row_count: float) -> DataFrame:
    """Repartition by ``keys`` for a window or aggregation over roughly ``row_count`` rows.

    This replaces that operation's own shuffle. Small inputs are returned unchanged.
    """
    num_partitions = estimate_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def size_shuffles_for(
    spark: SparkSession, row_count: float
) -> AbstractContextManager[None]:
    """Give every shuffle in the ``with`` block enough partitions for up to ``row_count`` rows.

    Adaptive query execution still coalesces smaller shuffles and splits skewed join partitions.
    """
    num_partitions = estimate_partition_count(spark, row_count)
    conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        **_get_partition_size_conf(spark),
    }
    return session_defaults(spark, conf if num_partitions else {})


@contextmanager
def adaptive_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE to coalesce and split shuffle partitions to a bounded size.

    A stateful streaming query disables AQE in its session, which also affects micro-batch writes.
    """
    previous_value = spark.conf.get(_ADAPTIVE_SETTING)
    spark.conf.set(_ADAPTIVE_SETTING, "true")
    try:
        with session_defaults(spark, _get_partition_size_conf(spark)):
            yield
    finally:
        spark.conf.set(_ADAPTIVE_SETTING, previous_value)


def _get_partition_size_conf(spark: SparkSession) -> dict[str, str]:
    partition_bytes = _get_rows_per_task(spark) * BYTES_PER_ROW
    return {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes)}


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
