"""Exact overlap counts for long sets, computed by pairwise block comparison.

Joining long sets on their tokens would produce a row for every token that any pair shares. Instead,
sets of similar size are hash-partitioned into blocks, and two blocks are compared only if their set
sizes and token ranges allow a similar pair. Each set is shuffled once per block it is compared
with, and only qualifying pairs are emitted.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.sources.workspace import materialize

TOKENS_PER_BLOCK = 2**19


def find_similar_long_sets(
    sorted_sets_df: DataFrame,
    min_similarity: Fraction,
    min_overlap: int,
    long_size: int,
) -> DataFrame:
    """Return ``left, right, shared, either`` for similar pairs with a set above ``long_size``.

    ``sorted_sets_df`` is a materialized DataFrame of ``id, size, tokens, searched``. A pair
    qualifies only if it shares one of the first ``searched`` tokens.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    is_candidate = (F.col("size") * denominator > long_size * numerator) & (
        F.col("searched") > 0
    )
    sets_df = sorted_sets_df.filter(is_candidate).withColumn(
        "band", F.floor(F.log2("size"))
    )
    band_stats_df = sets_df.groupBy("band").agg(
        F.ceil(F.sum(F.size("tokens")) / TOKENS_PER_BLOCK).alias("blocks"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.min(F.array_min("tokens")).alias("lowest"),
        F.max(F.array_max("tokens")).alias("highest"),
    )

    def is_candidate_band(other_band: Column) -> Column:
        def pair_min(field: str) -> Column:
            return F.least(F.col("own")[field], other_band[field])

        def pair_max(field: str) -> Column:
            return F.greatest(F.col("own")[field], other_band[field])

        sizes_compatible = denominator * pair_min("largest") >= numerator * pair_max(
            "smallest"
        )
        token_ranges_overlap = pair_max("lowest") <= pair_min("highest")
        return (
            sizes_compatible & token_ranges_overlap & (pair_max("largest") > long_size)
        )

    # There is one band per power of two of the set size, so these DataFrames are tiny.
    all_bands_df = band_stats_df.agg(F.collect_list(F.struct("*")).alias("all"))
    band_pairs_df = all_bands_df.select("all", F.explode("all").alias("own")).select(
        "own.band",
        "own.blocks",
        F.explode(F.filter("all", is_candidate_band)).alias("partner"),
    )
    replicated_df = sets_df.join(F.broadcast(materialize(band_pairs_df)), "band")
    replicated_df = replicated_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1))
    )
    own_block = F.array("band", F.pmod(F.xxhash64("id"), "blocks"))
    other_block = F.array("partner.band", "block")
    tile_key = (
        F.concat(F.least(own_block, other_block), F.greatest(own_block, other_block))
        .cast("string")
        .alias("tile")
    )
    side_flags = (own_block >= other_block).alias("searches"), (
        own_block <= other_block
    ).alias("is_searched")
    num_partitions = int(
        sorted_sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = replicated_df.select(
        tile_key, *side_flags, "id", "size", "tokens", "searched"
    ).repartition(num_partitions, "tile")
    return tiles_df.groupBy("tile").applyInArrow(
        lambda tile: _find_pairs_in_tile(tile, min_similarity, min_overlap, long_size),
        "left long, right long, shared long, either long",
    )


class _InvertedIndex:
    """An index from each token to the sets that contain it."""

    def __init__(self, sets: pa.ListArray):
        tokens = sets.flatten().to_numpy()
        sort_indices = np.argsort(tokens)
        self._owners = pc.list_parent_indices(sets).to_numpy()[sort_indices]
        self._tokens, self._starts, self._counts = np.unique(
            tokens[sort_indices], return_index=True, return_counts=True
        )
        self._size = len(sets)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        positions = np.searchsorted(self._tokens, tokens).clip(
            max=len(self._tokens) - 1
        )
        positions = positions[self._tokens[positions] == tokens]
        counts = self._counts[positions]
        offsets = np.repeat(
            self._starts[positions] - np.cumsum(counts) + counts, counts
        )
        return np.bincount(
            self._owners[offsets + np.arange(len(offsets))], minlength=self._size
        )


def _find_pairs_in_tile(
    tile: pa.Table, min_similarity: Fraction, min_overlap: int, long_size: int
) -> pa.Table:
    numerator, denominator = min_similarity.as_integer_ratio()
    probes = tile.filter(tile["searches"])
    targets = tile.filter(tile["is_searched"])
    matches = [np.empty((4, 0), np.int64)]
    if targets.num_rows:
        index = _InvertedIndex(targets["tokens"].combine_chunks())
        target_ids = targets["id"].to_numpy()
        target_sizes = targets["size"].to_numpy()
        for probe, token_list in zip(
            probes.drop_columns("tokens").to_pylist(), probes["tokens"]
        ):
            tokens = token_list.values.to_numpy()
            prefix_overlap, suffix_overlap = map(
                index.overlaps, np.split(tokens, [probe["searched"]])
            )
            overlap = prefix_overlap + suffix_overlap
            union_size = target_sizes + probe["size"] - overlap
            is_match = (
                (prefix_overlap > 0)
                & (overlap >= min_overlap)
                & (denominator * overlap >= numerator * union_size)
            )
            is_match &= np.maximum(target_sizes, probe["size"]) > long_size
            if probe["is_searched"]:
                is_match &= target_ids < probe["id"]
            matches.append(
                np.stack(
                    [
                        np.full(len(target_ids), probe["id"]),
                        target_ids,
                        overlap,
                        union_size,
                    ]
                )[:, is_match]
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["left", "right", "shared", "either"]
    )
