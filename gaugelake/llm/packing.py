"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces are sorted by length and distributed round-robin into bounded-size groups called lots. Each
lot therefore has the same length distribution as the whole corpus and is packed independently.
"""

import math
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import Batches, RaggedArray, concat_ranges, rebatch_by_size
from gaugelake.llm.ordering import with_row_index
from gaugelake.llm.subwords import (
    BATCH_BYTES,
    SubwordTokenizer,
    to_tokenizer_input,
    broadcast_vocabulary,
)
from gaugelake.sources.workspace import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 0,
    vocabulary: str | None = None,
    with_ids: bool = False,
    pieces_per_lot: int = 32_768,
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is encoded as its subword IDs followed by ``eos_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    ``with_ids`` adds each piece's token ``ids``; without it only lengths are shuffled.

    Null or empty text encodes to just ``eos_id``. Duplicate rows and rows with a null ID are all
    packed. Ties are broken by ID, so results are deterministic. Other columns are ignored, and
    empty input produces empty output.
    """
    if capacity < 1 or pieces_per_lot < 1:
        raise ValueError("capacity and pieces_per_lot must be at least 1")
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_tokenizer_input("text").alias("content")
    )
    schema = _PIECES_SCHEMA + ", ids array<int>" * with_ids
    tokenized = texts.mapInArrow(
        lambda batches: _tokenize_and_split(
            batches, vocab_broadcast, capacity, eos_id, with_ids
        ),
        schema,
    )
    pieces = materialize(tokenized)
    num_lots = max(1, math.ceil(pieces.count() / pieces_per_lot))

    order_cols = ["length", "doc_id", "piece", "ids_crc32"]
    ranked = with_row_index(
        pieces.withColumn("lot", F.lit(0)), "lot", order_cols, "rank"
    )
    by_lot = (
        ranked.withColumn("lot", F.col("rank") % num_lots)
        .repartition(num_lots, "lot")
        .groupBy("lot")
    )

    def pack_lot(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("rank")
        bins, offsets = best_two_fit(lot["length"].to_numpy(), capacity)
        sequence_ids = lot["lot"].to_numpy() * pieces_per_lot + bins
        packed = lot.drop_columns(["lot", "rank"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    return by_lot.applyInArrow(pack_lot, f"{schema}, sequence_id long, offset long")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` from pieces packed using ``with_ids=True``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Lengths must be between 1 and ``capacity``."""
    bins = list(_fill_bins(_RemainingItems(lengths), capacity))
    packed = RaggedArray.of_lengths(
        np.array([length for bin_items in bins for length in bin_items], np.int64),
        [len(bin_items) for bin_items in bins],
    )
    starts = np.cumsum(packed.values) - packed.values
    offsets = starts - starts[packed.bounds[packed.owners]]
    positions = np.empty(len(lengths), np.int64)
    positions[np.argsort(lengths, kind="stable")] = np.argsort(
        packed.values, kind="stable"
    )
    return packed.owners[positions], offsets[positions]


class _RemainingItems:
    """A multiset of the lengths of items not yet packed."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self._lengths, free_space)
        return self._lengths[index - 1] if index else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the best-fitting pair, if any. Ties go to the most even pair to save short items."""
        lengths = np.flatnonzero(self._counts[:free_space])
        shorter = lengths[2 * lengths <= free_space][::-1]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        sums = (shorter + longer) * ((shorter < longer) | (self._counts[shorter] > 1))
        if not sums.any():
            return ()
        best_idx = sums.argmax()
        return int(longer[best_idx]), int(shorter[best_idx])

    def take(self, length: int) -> int:
        """Remove an item and return its length."""
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        """Restore a previously removed item."""
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1


def _fill_bins(remaining: _RemainingItems, capacity: int) -> Iterator[list[int]]:
    """Fill each bin longest first, then swap its shortest item for a pair while the fit improves."""
    while remaining.longest_within(capacity):
        bin_items, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            bin_items.append(remaining.take(length))
            free_space -= length
        while free_space and len(bin_items) > 1:
            shortest = min(bin_items)
            pair = remaining.best_pair_within(free_space + shortest)
            if sum(pair) <= shortest:
                break
            bin_items.remove(shortest)
            bin_items += map(remaining.take, pair)
            remaining.put_back(shortest)
            free_space -= sum(pair) - shortest
        yield bin_items


def _tokenize_and_split(
    batches: Batches, vocabulary: Broadcast, capacity: int, eos_id: int, with_ids: bool
) -> Batches:
    tokenizer = SubwordTokenizer(*vocabulary.value)
    for batch in rebatch_by_size(batches, "content", BATCH_BYTES):
        encoded = tokenizer.encode(batch["content"])
        doc_lengths = encoded.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        token_ids = np.insert(encoded.values, encoded.bounds[1:], eos_id).astype(
            "<u4", copy=False
        )
        pieces = RaggedArray.of_lengths(token_ids, lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": np.fromiter(map(zlib.crc32, pieces), np.int64),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                pieces.bounds, token_ids.astype(np.int32)
            )
        yield pa.record_batch(columns)
