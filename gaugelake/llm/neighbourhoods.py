"""Assign shingle sets to candidate groups so that every similar pair shares at least one group.

A single signature tree over the whole corpus would prune nothing, because its upper-node bitmaps
would be saturated. The corpus is therefore first split by prefix filtering: with shingles in a
global order, rarest first, the first shingle two similar sets share appears early in both. Each
shingle maps to a leader, the smallest key among the sets containing it, so the many shingles shared
by near-duplicates produce a single group.

Prefixes are extended beyond the minimum length so that a similar pair shares several prefix
shingles. A set can then prune leaders that only a few shingles map to. These are chance matches,
and their number per set would otherwise grow with the corpus.

Common shingles are estimated from a sample. This affects only performance, never the results.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    run_start_mask,
    select_and_append_columns,
    column_to_numpy,
    concat_ranges,
    find_run_bounds,
    rebatch_by_size,
)
from gaugelake.llm.hashing import mix64, shingle_sets
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    collect_most_frequent,
    estimate_task_count,
)
from gaugelake.sources.workspace import materialize, get_materialized_bytes

TEXT_BATCH_BYTES = 2**19

_SAMPLED_SHARE = 1 / 32
_MAX_COMMON_SHINGLES = 2**20
_PREFIX_BATCH_BYTES = 8 * 2**20
_PREFIX_BYTES_PER_TASK = 12 * 2**20

# The first shingles a similar pair shares fall in the *early* part of the smaller set's prefix.
# The least significant bit of a shingle's hash flags whether it is in that part.
_EARLY_BIT = np.uint64(1)

_PROFILES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_key long, set_check long, spare long, "
    "rare binary, common array<struct<leader: long, is_early: boolean, shared: long>>"
)
_PREFIX_MATCHES_SCHEMA = "set_key long, leader long, is_early boolean, shared long"


def build_shingle_profiles(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Materialize each text's unique ``node`` ID and shingle set size, 128-bit key and prefix."""
    common = _broadcast_common_shingles(texts, width)
    profiles = texts.mapInArrow(
        lambda batches: _profile_batches(batches, common, threshold, width),
        _PROFILES_SCHEMA,
    )
    return materialize(profiles.withColumn("node", F.monotonically_increasing_id()))


def find_candidate_groups(materialized_profiles: DataFrame) -> DataFrame:
    """Return ``set_key, leader, is_early`` for sets with enough prefix overlap with other sets."""
    num_partitions = estimate_task_count(
        materialized_profiles,
        get_materialized_bytes(materialized_profiles),
        _PREFIX_BYTES_PER_TASK,
    )
    packed_shingles = materialized_profiles.select("set_key", "rare").mapInArrow(
        lambda batches: _partition_rare_shingles(batches, num_partitions),
        "part int, shingles binary, keys binary, repeats binary",
    )
    rare_matches = packed_shingles.repartitionById(num_partitions, "part").mapInArrow(
        _find_prefix_matches, _PREFIX_MATCHES_SCHEMA
    )
    # Duplicate sets list the same common shingles (max); tasks count disjoint rare shingles (sum).
    common_matches = materialized_profiles.select(
        "set_key", "spare", F.inline_outer("common")
    )
    all_matches = rare_matches.unionByName(
        common_matches.withColumnRenamed("shared", "common"), True
    )
    leaders = (
        all_matches.fillna(0, ["shared", "common"])
        .groupBy("set_key", "leader")
        .agg(
            (F.sum("shared") + F.max("common")).alias("shared"),
            F.bool_or("is_early").alias("is_early"),
            F.min("spare").alias("spare"),
        )
    )
    set_window = Window.partitionBy("set_key")
    slack = F.min("spare").over(set_window)
    shared_sum = F.sum("shared")
    # Each set in a pair may prune up to half of the pair's surplus shared shingles.
    is_needed = 2 * shared_sum.over(set_window.orderBy("shared", "leader")) > slack
    candidates = leaders.withColumn(
        "is_kept", is_needed & (shared_sum.over(set_window) > slack)
    ).where("is_kept")
    return candidates.select("set_key", "leader", "is_early")


def _broadcast_common_shingles(texts: DataFrame, width: int) -> Broadcast:
    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "content", TEXT_BATCH_BYTES):
            sets = shingle_sets(RaggedArray.of_binary(batch["content"]), width)
            keys = sets.sums().view(np.int64)[sets.owners]
            yield pa.record_batch(
                {"shingle": sets.values.view(np.int64), "set_key": keys}
            )

    sample = texts.select("content").sample(_SAMPLED_SHARE, seed=0)
    by_shingle = sample.mapInArrow(
        explode_shingles, "shingle long, set_key long"
    ).groupBy("shingle")
    counts = by_shingle.agg(
        F.count("*").alias("count"), F.min("set_key").alias("leader")
    )
    common = collect_most_frequent(
        materialize(counts.where(F.col("count") > 1)), _MAX_COMMON_SHINGLES
    )
    return texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common.columns]
    )


def _profile_batches(
    batches: Batches, common: Broadcast, threshold: Fraction, width: int
) -> Batches:
    shingles, counts, leaders = common.value
    index = pd.Index(shingles)
    counts = np.append(counts, 0)
    for batch in rebatch_by_size(batches, "content", TEXT_BATCH_BYTES):
        sets = shingle_sets(RaggedArray.of_binary(batch["content"]), width)
        common_idx = index.get_indexer(sets.values.view(np.int64))
        rare_first = np.argsort((sets.owners << 40) + counts[common_idx], kind="stable")
        early_lengths, full_lengths = _prefix_lengths(sets.lengths, threshold)
        prefix_idx = rare_first[concat_ranges(sets.bounds[:-1], full_lengths)]
        set_idx = np.repeat(np.arange(len(sets)), full_lengths)
        is_early = concat_ranges(0, full_lengths) < early_lengths[set_idx]
        is_rare = common_idx[prefix_idx] < 0
        tagged_hashes = sets.values[prefix_idx] & ~_EARLY_BIT | is_early
        rare = RaggedArray.of_lengths(
            tagged_hashes[is_rare], np.bincount(set_idx[is_rare], minlength=len(sets))
        )
        shared_counts = _count_shared_shingles(
            set_idx[~is_rare],
            leaders[common_idx[prefix_idx[~is_rare]]],
            is_early[~is_rare],
        )
        bounds = np.searchsorted(shared_counts.column(0), np.arange(len(sets) + 1))
        yield select_and_append_columns(
            batch,
            IDENTITY_COLUMNS,
            n_shingles=sets.lengths,
            set_key=sets.sums().view(np.int64),
            set_check=RaggedArray(mix64(sets.values), sets.bounds)
            .sums()
            .view(np.int64),
            spare=_prefix_extension(_ceil_fraction(sets.lengths, threshold), threshold),
            rare=rare.to_binary(),
            common=pa.ListArray.from_arrays(
                bounds, shared_counts.remove_column(0).to_struct_array()
            ),
        )


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes * share.numerator // share.denominator)


def _prefix_extension(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix extension. A similar pair's prefix overlap exceeds the smaller set's extension."""
    return np.minimum(2 + sizes // 16, _ceil_fraction(sizes, threshold) - 1)


def _prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> list[np.ndarray]:
    """Return early and full prefix lengths, from the minimum overlap with a larger set and with any set."""
    min_overlaps = _ceil_fraction(
        sizes, 2 * threshold / (1 + threshold)
    ), _ceil_fraction(sizes, threshold)
    return [
        sizes - overlap + 1 + _prefix_extension(sizes, threshold)
        for overlap in min_overlaps
    ]


def _count_shared_shingles(
    set_keys: np.ndarray, leaders: np.ndarray, is_early: np.ndarray
) -> pa.RecordBatch:
    """Count shingles per (set, leader) pair and flag whether any of them is early."""
    order = np.lexsort((is_early, leaders, set_keys))
    bounds = find_run_bounds(set_keys[order], leaders[order])
    last_idx = order[bounds[1:] - 1]
    columns = [
        set_keys[last_idx],
        leaders[last_idx],
        is_early[last_idx],
        np.diff(bounds),
    ]
    return pa.record_batch(columns, ["set_key", "leader", "is_early", "shared"])


def _partition_rare_shingles(batches: Batches, num_partitions: int) -> Batches:
    """Pack each batch's rare shingles into one row per partition, avoiding a row per shingle."""
    for batch in rebatch_by_size(batches, "rare", _PREFIX_BATCH_BYTES):
        keys, row_idx = np.unique(column_to_numpy(batch, "set_key"), return_index=True)
        rare = RaggedArray.of_binary(batch["rare"], np.uint64).take(row_idx)
        partition_ids = (
            (rare.values >> _EARLY_BIT) % np.uint64(num_partitions)
        ).astype(np.min_scalar_type(num_partitions))
        order = np.argsort(partition_ids, kind="stable")
        partition_ids = partition_ids[order]
        set_idx = rare.owners[order]
        partition_bounds = find_run_bounds(partition_ids)
        set_bounds = find_run_bounds(partition_ids, set_idx)
        key_bounds = np.searchsorted(set_bounds, partition_bounds)
        yield pa.record_batch(
            {
                "part": partition_ids[partition_bounds[:-1]].astype(np.int32),
                "shingles": RaggedArray(
                    rare.values[order], partition_bounds
                ).to_binary(),
                "keys": RaggedArray(
                    keys[set_idx[set_bounds[:-1]]], key_bounds
                ).to_binary(),
                "repeats": RaggedArray(
                    np.diff(set_bounds).astype(np.int32), key_bounds
                ).to_binary(),
            }
        )


def _find_prefix_matches(batches: Batches) -> Batches:
    """Count a partition's shingles that occur in multiple sets and are early in at least one."""
    tagged_hashes, keys = _find_repeated_entries(batches)
    shingles = tagged_hashes >> _EARLY_BIT
    order = np.lexsort((keys, shingles))
    order = order[run_start_mask(tagged_hashes[order], keys[order])]
    keys = keys[order]
    early_flags = RaggedArray(
        tagged_hashes[order] & _EARLY_BIT, find_run_bounds(shingles[order])
    )
    is_match = ((early_flags.lengths > 1) & (early_flags.sums() > 0))[
        early_flags.owners
    ]
    leaders = keys[early_flags.bounds[early_flags.owners]]
    yield _count_shared_shingles(
        keys[is_match], leaders[is_match], early_flags.values[is_match] > 0
    )


def _find_repeated_entries(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    tagged_hashes = [np.empty(0, np.uint64)]
    keys = [np.empty(0, np.int64)]
    for batch in batches:
        run_lengths = RaggedArray.of_binary(batch["repeats"], np.int32).values
        keys.append(
            np.repeat(
                RaggedArray.of_binary(batch["keys"], np.int64).values, run_lengths
            )
        )
        tagged_hashes.append(RaggedArray.of_binary(batch["shingles"], np.uint64).values)
    tagged_hashes = np.concatenate(tagged_hashes)
    keys = np.concatenate(keys)
    is_repeated = pd.Index(tagged_hashes >> _EARLY_BIT).duplicated(keep=False)
    return tagged_hashes[is_repeated], keys[is_repeated]
