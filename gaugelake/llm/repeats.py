"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

1. Assign each sliding window an *anchor*, a content-defined substring one third of its length.
   Equal windows have equal anchors and adjacent windows usually share one, so each document
   produces few rows.
2. Extract the byte ranges with a duplicated anchor as *spans*. Group spans by their anchor's
   *leader*, one document block that contains the anchor. This co-locates all spans that may
   share a window.
3. Within each task, merge the Burrows-Wheeler transforms of the spans. Suffixes that remain in
   the same interval at a depth of one window length are duplicates.
4. Split skewed leaders, which have too many spans for one task, into salted sub-groups (*tiles*).
   Match the distinct windows across tiles by their 128-bit digests.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    concat_ranges,
    find_run_bounds,
    rebatch_by_group,
)
from gaugelake.llm.bwt import label_equal_windows
from gaugelake.llm.expressions import evaluate_once
from gaugelake.llm.hashing import sliding_uint64, span_hashes
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    select_identity_and_content,
    null_safe_join,
    materialise_lookup,
    estimate_task_count,
)
from gaugelake.sources.workspace import materialize, release

_STEP_BITS = 16
_PART_BITS = 15
_MERGE_BYTES = 2**16
_BYTES_PER_TASK = 8 * 2**20

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHORS_SCHEMA = (
    "doc_id long, text_hash long, anchor long, first int, last int, places int"
)
_MATCHES_SCHEMA = "span binary, first int, last int, is_repeated boolean, digest binary"


def remove_repeats(
    docs: DataFrame, length: int = 400, tile_bytes: int = 2**21
) -> DataFrame:
    """Return ``doc_id, n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs at another
    position, in the same document or a different one. All occurrences are removed, including
    overlapping ones, and ``removed`` lists the maximal ranges as ``start, end``. A range boundary
    may split a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Every row is counted
    regardless of its id, so duplicate rows of at least ``length`` bytes lose all their content.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = select_identity_and_content(docs)
    spans = _find_shared_spans(texts, length)
    matches = spans.drop("content").join(
        _find_repeated_windows(spans, length, tile_bytes), "span"
    )
    byte_range = F.struct(
        (F.col("origin") + F.col("first")).alias("first"),
        (F.col("origin") + F.col("last") + length - 1).alias("last"),
    )
    runs_by_doc = matches.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set(byte_range)).alias("runs")
    )
    removed_ranges = F.transform(
        _merge_runs(
            F.col("runs"), lambda run, next_run: next_run["first"] <= run["last"] + 1
        ),
        lambda run: F.struct(
            run["first"].alias("start"), (run["last"] + 1).alias("end")
        ),
    )
    removals = materialise_lookup(
        runs_by_doc.select(*IDENTITY_COLUMNS, removed_ranges.alias("removed"))
    )
    remaining_content = evaluate_once(
        F.col("content"), lambda text: _remove_byte_ranges(text, F.col("removed"))
    )
    return null_safe_join(texts, removals, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(remaining_content, "content").alias("kept"),
    )


def _find_shared_spans(texts: DataFrame, length: int) -> DataFrame:
    """Materialize candidate spans. Each window with a duplicated anchor is in exactly one span."""
    anchors = materialize(
        texts.mapInArrow(
            lambda batches: _find_anchors(batches, length), _ANCHORS_SCHEMA
        )
    )
    block_index = F.shiftright("first", _PART_BITS)
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        F.min(F.xxhash64("text_hash", block_index)).alias("leader"),
    )
    shared_anchors = anchors.join(
        materialise_lookup(anchor_stats.filter(F.col("places") > 1).drop("places")),
        "anchor",
    )
    run_struct = F.struct("first", "last", "leader", block_index.alias("part"))
    runs_by_doc = shared_anchors.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set(run_struct)).alias("runs")
    )

    def can_merge(run: Column, next_run: Column) -> Column:
        is_same_group = (next_run["leader"] == run["leader"]) & (
            next_run["part"] == run["part"]
        )
        return is_same_group & (next_run["first"] == run["last"] + 1)

    merged_runs = materialise_lookup(
        runs_by_doc.withColumn("runs", _merge_runs(F.col("runs"), can_merge))
    )

    def extract_span(text: Column, run: Column) -> Column:
        content = F.substring(
            text, run["first"] + 1, run["last"] - run["first"] + length
        )
        return F.struct(
            run["first"].alias("origin"),
            run["leader"].alias("leader"),
            content.alias("content"),
        )

    span_array = evaluate_once(
        F.col("content"),
        lambda text: F.transform("runs", lambda r: extract_span(text, r)),
    )
    exploded_spans = null_safe_join(texts, merged_runs, IDENTITY_COLUMNS).select(
        *IDENTITY_COLUMNS, F.inline(span_array)
    )
    spans = materialize(
        exploded_spans.withColumn("span", F.unhex(F.sha2("content", 256)))
    )
    release(anchors)
    return spans


def _find_repeated_windows(spans: DataFrame, length: int, tile_bytes: int) -> DataFrame:
    """Return ``span, first, last`` for each run of duplicated windows in a span."""
    distinct_spans = materialize(spans.groupBy("leader", "span", "content").count())
    leader_sizes = materialize(
        distinct_spans.groupBy("leader").agg(F.sum(F.length("content")).alias("bytes"))
    )
    tile_counts = leader_sizes.select(
        "leader", F.ceil(F.col("bytes") / tile_bytes).alias("tiles")
    )
    tiled_spans = distinct_spans.join(
        materialise_lookup(tile_counts.filter(F.col("tiles") > 1)), "leader", "left"
    ).select(
        F.xxhash64("leader", F.pmod(F.xxhash64("span"), F.col("tiles"))).alias("tile"),
        F.col("tiles").isNotNull().alias("is_cut"),
        "span",
        "content",
        "count",
    )
    num_partitions = estimate_task_count(
        spans, leader_sizes.agg(F.sum("bytes")).first()[0] or 0, _BYTES_PER_TASK
    )
    sorted_spans = tiled_spans.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    tile_results = materialize(
        sorted_spans.mapInArrow(
            lambda batches: _search_tiles(batches, length), _MATCHES_SCHEMA
        )
    )
    release(distinct_spans)

    repeated = tile_results.filter(F.col("digest").isNull())
    if not (windows := tile_results.filter(F.col("digest").isNotNull())).isEmpty():
        duplicate_digests = materialise_lookup(
            windows.groupBy("digest").count().filter(F.col("count") > 1)
        )
        cross_tile_matches = windows.filter(~F.col("is_repeated")).join(
            duplicate_digests, "digest", "left_semi"
        )
        repeated = repeated.unionByName(cross_tile_matches)
    return materialise_lookup(repeated.select("span", "first", "last"))


def _merge_runs(
    sorted_runs: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive ``first, last`` runs that satisfy ``can_merge``."""

    def is_boundary(index: Column) -> Column:
        return ~F.coalesce(
            can_merge(F.get(sorted_runs, index - 1), F.get(sorted_runs, index)),
            F.lit(False),
        )

    start_runs = F.filter(sorted_runs, lambda _, index: is_boundary(index))
    end_runs = F.filter(sorted_runs, lambda _, index: is_boundary(index + 1))
    return F.zip_with(
        start_runs, end_runs, lambda run, end: run.withField("last", end["last"])
    )


def _remove_byte_ranges(content: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(content))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def _find_anchors(batches: Batches, length: int) -> Batches:
    """Emit one row for each run of consecutive windows in a document that share an anchor."""
    anchor_bytes = max(1, length // 3)
    for batch in batches:
        texts = RaggedArray.of_binary(batch["content"])
        anchor_runs = []
        for offset in range(0, len(texts.values) - length + 1, 1 << _STEP_BITS):
            data = texts.values[offset : offset + (1 << _STEP_BITS) + length - 1]
            positions = _find_anchor_positions(data, length, anchor_bytes)
            doc_bounds = np.clip(texts.bounds - offset, 0, len(positions))
            run_bounds = np.union1d(find_run_bounds(positions), doc_bounds)
            doc_indices = np.searchsorted(doc_bounds, run_bounds[:-1], "right") - 1
            firsts = run_bounds[:-1] + offset - texts.bounds[doc_indices]
            lasts = np.minimum(
                firsts + np.diff(run_bounds) - 1, texts.lengths[doc_indices] - length
            )
            anchors = span_hashes(
                data,
                positions[run_bounds[:-1]],
                np.full(len(doc_indices), anchor_bytes),
            )
            columns = np.stack([doc_indices, anchors.view(np.int64), firsts, lasts])
            doc_indices, anchors, firsts, lasts = columns[:, firsts <= lasts]
            # Periodic text repeats the same anchor at successive positions, so merge those runs.
            merged_bounds = find_run_bounds(doc_indices, anchors)
            starts = merged_bounds[:-1]
            ends = merged_bounds[1:]
            anchor_runs.append(
                [
                    doc_indices[starts],
                    anchors[starts],
                    firsts[starts],
                    lasts[ends - 1],
                    ends - starts,
                ]
            )
        if anchor_runs:
            doc_indices, anchors, *run_fields = np.concatenate(anchor_runs, axis=1)
            key_columns = [batch[name].take(doc_indices) for name in IDENTITY_COLUMNS]
            columns = [
                *key_columns,
                anchors,
                *(field.astype(np.int32) for field in run_fields),
            ]
            yield pa.record_batch(
                columns, [*IDENTITY_COLUMNS, "anchor", "first", "last", "places"]
            )


def _find_anchor_positions(
    data: np.ndarray, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's minimizer: the leftmost anchor position with the lowest prefix hash."""
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    keys = sliding_uint64(data) << np.uint64(8 * max(0, 8 - anchor_bytes))
    keys *= _HASH_MULTIPLIER
    keys &= ~position_mask
    keys |= np.arange(len(data), dtype=np.uint64)
    num_covered = 1
    num_candidates = length - anchor_bytes + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        num_covered += step
    return (keys[: len(data) - length + 1] & position_mask).view(np.int64)


def _search_tiles(batches: Batches, length: int) -> Batches:
    """Emit runs of duplicated windows, plus a digest per distinct window for split leaders."""
    for batch in rebatch_by_group(batches, "tile", "content", _MERGE_BYTES):
        spans = RaggedArray.of_binary(batch["content"])
        labels = label_equal_windows(spans, length)
        span_indices = labels.owners
        offsets = concat_ranges(0, labels.lengths)
        occurrences = np.bincount(
            labels.values, column_to_numpy(batch, "count")[span_indices]
        )
        is_repeated = occurrences[labels.values] > 1

        bounds = find_run_bounds(span_indices, is_repeated)
        firsts, lasts = (
            endpoints[is_repeated[bounds[:-1]]]
            for endpoints in (bounds[:-1], bounds[1:] - 1)
        )
        windows_to_hash = np.flatnonzero(column_to_numpy(batch, "is_cut")[span_indices])
        windows_to_hash = np.sort(
            windows_to_hash[
                np.unique(labels.values[windows_to_hash], return_index=True)[1]
            ]
        )
        digests = _window_digests(
            spans.values,
            spans.bounds[span_indices[windows_to_hash]] + offsets[windows_to_hash],
            length,
        )
        digests = pa.concat_arrays([pa.nulls(len(firsts), pa.binary()), digests])
        firsts = np.append(firsts, windows_to_hash)
        lasts = np.append(lasts, windows_to_hash)
        for start in range(0, len(firsts), _MERGE_BYTES):
            rows = slice(start, start + _MERGE_BYTES)
            yield pa.record_batch(
                {
                    "span": batch["span"].take(span_indices[firsts[rows]]),
                    "first": offsets[firsts[rows]].astype(np.int32),
                    "last": offsets[lasts[rows]].astype(np.int32),
                    "is_repeated": is_repeated[firsts[rows]],
                    "digest": digests[rows],
                }
            )


def _window_digests(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    content = data.tobytes()
    digests = (
        xxhash.xxh3_128_digest(content[start : start + length]) for start in starts
    )
    return RaggedArray(
        np.fromiter(digests, "S16", len(starts)), np.arange(len(starts) + 1)
    ).to_binary()
