"""Corpus table schemas, readers and join helpers shared by all operators."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from gaugelake.llm.expressions import null_to_empty, to_utf8_bytes
from gaugelake.sources.paths import HadoopPath
from gaugelake.sources.tables import table_path
from gaugelake.sources.workspace import materialize, get_materialized_bytes

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType())
)
PAGES_SCHEMA = (
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType())
)

# doc_id may be null or duplicated, so the document join key also includes the text hash.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

MAX_BROADCAST_BYTES = 4 * 2**20

_BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_MIN_BYTES_PER_TASK = 512 * 2**10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return _read(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from ``data_dir``."""
    return _read(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)


def text_hash() -> Column:
    """Return the expression for the ``text_hash`` column of ``IDENTITY_COLUMNS``."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def select_identity_and_content(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``IDENTITY_COLUMNS``, the text as binary ``content``, and any ``extra_columns``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        to_utf8_bytes("text").alias("content"),
        *extra_columns,
    )


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if it is small on disk.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    lookup_df = materialize(df)
    return (
        F.broadcast(lookup_df)
        if get_materialized_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``keep_flags``.

    ``keep_flags`` has one row per input row, keyed by ``IDENTITY_COLUMNS``. If only some rows with
    the same key are marked ``kept``, they are deduplicated to the one whose JSON sorts first. If
    none are, all are dropped.
    """
    flags_by_key = keep_flags.groupBy(*IDENTITY_COLUMNS).agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    keys_with_drops = materialise_lookup(flags_by_key.filter(~F.col("all_stay")))
    keyed_df = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    retained_df = null_safe_join(
        keyed_df, keys_with_drops, IDENTITY_COLUMNS, "left_anti"
    )
    if not (dedup_keys := keys_with_drops.filter("one_stays")).isEmpty():
        duplicates_df = null_safe_join(
            keyed_df, dedup_keys, IDENTITY_COLUMNS, "left_semi"
        )
        retained_df = retained_df.union(
            duplicates_df.groupBy(*IDENTITY_COLUMNS).agg(
                F.min_by("row", F.to_json("row"))
            )
        )
    return retained_df.select("row.*")


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent rows from a materialized table.

    If the table exceeds the limit, return all rows above a ``count`` cutoff chosen to fit it.
    """
    if counts.count() <= limit:
        return counts.toArrow()
    frequency_bucket = F.floor(4 * F.log2("count")).alias("level")
    cumulative_rows = 0
    for cutoff_bucket, row_count in sorted(
        counts.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            break
    return counts.filter(frequency_bucket > cutoff_bucket).toArrow()


def estimate_task_count(df: DataFrame, total_size: float, size_per_task: float) -> int:
    """Return enough tasks to stay within ``size_per_task``, adding more if cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = total_size / size_per_task
    return max(1, math.ceil(min_tasks), min(2 * cores, math.ceil(32 * min_tasks)))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, repartitioning small tables since text processing costs far more than I/O."""
    df = spark.read.schema(schema).parquet(path)
    num_files, total_bytes = HadoopPath(spark, path).usage()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_files < num_partitions and total_bytes < _BROADCAST_THRESHOLD_BYTES
        else df
    )
