"""A Bloom filter of the lake's reading keys, stored as a table so it can scale to any size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.clock import utc_date
from gaugelake.operators.parsing import parse_accepted_messages
from gaugelake.schema import READING_KEY, MESSAGE_KEY
from gaugelake.sources.tables import write_and_reload

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_KEY = ["event_date", "block"]


class ReadingBloomFilter:
    """Identify readings that are definitely new, so only the rest need an exact lookup.

    This is a split block Bloom filter: each row is a block of eight 64-bit words, and a key sets
    one bit in each word of one block. A lookup is therefore an equi-join. Blocks are allocated per
    day in proportion to its reading count, which limits each task's updates to the days it reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._days_path = f"{path}/days"
        self._blocks_path = f"{path}/blocks"

    def build(self, readings: DataFrame, bits_per_reading: int = 12) -> None:
        """Build and write the filter. Twelve bits per reading give about 0.4% false positives."""
        keys_df = readings.select(
            *READING_KEY, utc_date("event_time").alias("event_date")
        )
        block_count = F.ceil(
            F.count("*") * bits_per_reading / (64 * len(_WORD_COLUMNS))
        ).alias("blocks")
        block_counts_df = write_and_reload(
            keys_df.groupBy("event_date").agg(block_count), self._days_path
        )
        word_aggs = [
            F.bit_or(mask).alias(word_col)
            for word_col, mask in zip(_WORD_COLUMNS, _build_bit_masks())
        ]
        write_and_reload(
            _with_block_and_pattern(keys_df, block_counts_df)
            .groupBy(_BLOCK_KEY)
            .agg(*word_aggs),
            self._blocks_path,
        )

    def screen(self, messages: DataFrame) -> DataFrame:
        """Return each accepted message's key and ``maybe_stored``, false only for new readings."""
        hashed_df = _with_block_and_pattern(
            parse_accepted_messages(messages), self.spark.read.parquet(self._days_path)
        )
        joined_df = hashed_df.join(
            self.spark.read.parquet(self._blocks_path), _BLOCK_KEY, "left"
        )
        all_bits_set = F.isnotnull(_WORD_COLUMNS[0])
        for word_col, mask in zip(_WORD_COLUMNS, _build_bit_masks()):
            all_bits_set &= F.col(word_col).bitwiseAND(mask) != 0
        return joined_df.select(*MESSAGE_KEY, all_bits_set.alias("maybe_stored"))


def _with_block_and_pattern(
    keys_df: DataFrame, block_counts_df: DataFrame
) -> DataFrame:
    """Add each key's ``block`` index and the ``pattern`` hash that selects its bits.

    For days missing from the filter, the block falls back to the raw hash. It matches nothing and,
    unlike a null join key, distributes those rows evenly to avoid skew.
    """
    key_hash = F.xxhash64(*READING_KEY)
    return keys_df.join(block_counts_df, "event_date", "left").withColumns(
        {
            "block": F.coalesce(F.pmod(key_hash, "blocks"), key_hash),
            "pattern": F.xxhash64(key_hash),
        }
    )


def _build_bit_masks() -> list[Column]:
    """Build a single-bit mask per word, each from a separate six bits of ``pattern``."""
    bit_offsets = [
        F.shiftright("pattern", 6 * index).bitwiseAND(63)
        for index in range(len(_WORD_COLUMNS))
    ]
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
