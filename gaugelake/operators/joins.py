"""Join strategies for cases where shuffling by key would skew the work onto a few tasks."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.sources.workspace import materialize, get_materialized_bytes

_ROWS_PER_BLOCK = 1_000

# Per-task limit on the materialized size of the build side, since its hash table cannot spill.
_MAX_HASH_JOIN_BYTES = 16 * 2**20

# Bucket widths are 2**4, 2**10, 2**20 and so on, so a range spans at most about 1,000 buckets.
_MIN_BITS = 4
_BITS_PER_WIDTH = 10


def join_type_attributes(
    df: DataFrame, device_types: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Add device type ``attributes`` to each row, dropping rows of unknown types.

    ``device_types`` is safe to broadcast: it has one row for each of a few types and does not grow
    with the data.
    """
    return df.join(
        F.broadcast(device_types.select("device_type", *attributes)), "device_type"
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per key, for joining to a much larger table.

    If the lookup is too large to broadcast, Spark would use a sort-merge join. The shuffle hash
    hint avoids the sort: each task holds only its partition of the lookup and streams the larger
    side, and skewed keys are still split.
    """
    materialized = materialize(lookup)
    conf = lookup.sparkSession.conf
    broadcast_limit = _parse_byte_size(conf.get("spark.sql.autoBroadcastJoinThreshold"))
    hash_limit = _MAX_HASH_JOIN_BYTES * int(conf.get("spark.sql.shuffle.partitions"))
    use_shuffle_hash = (
        broadcast_limit < get_materialized_bytes(materialized) <= hash_limit
    )
    return materialized.hint("shuffle_hash") if use_shuffle_hash else materialized


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner join with salting, spreading keys with many rows on both sides across tasks.

    AQE detects skew from input size, so it misses keys that are skewed only in the join output.
    For these keys, right rows are salted into blocks by hashing ``right_id``, and left rows are
    replicated to every block.
    """
    keys = list(keys)
    block_counts = right.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    skewed_keys = materialize(block_counts.filter(F.col("blocks") > 1))
    if skewed_keys.isEmpty():
        return left.join(right, keys)
    num_blocks = F.coalesce("blocks", F.lit(1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(skewed_keys, keys, "left").withColumn("block", salt).drop("blocks")
        )
        return salted.repartition(num_partitions, *keys, "block")

    salted_right = salt_and_repartition(right, F.pmod(F.xxhash64(right_id), num_blocks))
    replicated_left = salt_and_repartition(
        left, F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return replicated_left.join(salted_right, [*keys, "block"]).drop("block")


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    position: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to every range with the same key where ``start <= position < end``.

    Joining on the key alone would compare every point with every range. Instead, each range is
    exploded into the buckets it overlaps, with a bucket width based on its length, and each point
    probes one bucket per width in use. This leaves few non-matching candidates to filter out.
    """
    non_empty_ranges = ranges.filter(F.col(start) < F.col(end))
    length_bits = F.log2(
        F.greatest(F.col(end).cast("double") - F.col(start), F.lit(1.0))
    )
    width_bits = (
        F.floor(F.least(length_bits, F.lit(60)) / _BITS_PER_WIDTH) * _BITS_PER_WIDTH
    )
    ranges_with_width = non_empty_ranges.withColumn(
        "bits", F.greatest(width_bits, F.lit(_MIN_BITS)).cast("int")
    )
    widths = sorted(
        bits for (bits,) in ranges_with_width.select("bits").distinct().collect()
    )

    def get_bucket(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("bits"))

    overlapping_buckets = F.sequence(
        get_bucket(F.col(start)), get_bucket(F.col(end) - 1)
    )
    bucketed_ranges = ranges_with_width.withColumn(
        "bucket", F.explode(overlapping_buckets)
    )
    points_with_width = points.withColumn(
        "bits", F.explode(F.lit(widths).cast("array<int>"))
    )
    bucketed_points = points_with_width.withColumn(
        "bucket", get_bucket(F.col(position))
    )
    candidates = bucketed_points.join(bucketed_ranges, [*keys, "bits", "bucket"])
    is_in_range = (F.col(position) >= F.col(start)) & (F.col(position) < F.col(end))
    return candidates.filter(is_in_range).drop("bits", "bucket")


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``-1``, ``256k`` or ``10MB``, into bytes."""
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
