"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Suffixes are sorted only within a shard. The merge (Holt and McMillan, 2014) then reads only the
BWTs. It starts with blocks of rows that share their first symbol, and each iteration splits every
block by the blocks of later suffixes in the same texts. Rows from one shard keep their relative
order, so each iteration merges sorted runs. Singleton blocks are fully resolved and are skipped
(Egidi and Manzini, 2017). Here each iteration doubles the prefix length instead of incrementing it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gaugelake.llm.arrays import RaggedArray, run_start_mask, concat_ranges

_FIRST_TERMINATOR = 256


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted order."""

    preceding: np.ndarray
    positions: np.ndarray


class MergedSuffixes(NamedTuple):
    """The position of each suffix in merged order, and the first row of its block.

    Two suffixes are in the same block if and only if they share a prefix of the requested length.
    """

    positions: np.ndarray
    blocks: np.ndarray


def compute_bwt(symbols: np.ndarray, positions: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT by prefix doubling. Each text must end in a unique terminator."""
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = sum(
        padded[k : k - depth] << (symbol_bits * (depth - 1 - k)) for k in range(depth)
    )
    suffixes = _SuffixBlocks(keys, "quicksort")
    while len(suffixes.unsettled):
        suffixes.split_by(suffixes.unsettled + depth)
        depth *= 2
    return BurrowsWheelerTransform(
        symbols[suffixes.order - 1], positions[suffixes.order]
    )


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixes:
    """Merge the rows of all shards, ordered by the first ``depth`` symbols of their suffixes."""
    # Inverse LF mapping: the k-th row starting with a symbol is followed in its text by the
    # k-th row preceded by that symbol.
    successors = [np.argsort(shard.preceding, kind="stable") for shard in shards]
    offsets = np.cumsum([0, *map(len, successors)])
    jump = np.concatenate([rows + offset for rows, offset in zip(successors, offsets)])
    suffixes = _SuffixBlocks(
        np.concatenate([shard.preceding for shard in shards])[jump], "stable"
    )

    num_doublings = depth.bit_length() - 1
    remainder_jump = np.arange(len(jump))
    for power in range(num_doublings):
        suffixes.split_by(jump[suffixes.unsettled])
        if depth >> power & 1:
            remainder_jump = jump[remainder_jump]
        jump = jump[jump]
    suffixes.split_by(remainder_jump[suffixes.unsettled])
    positions = np.concatenate([shard.positions for shard in shards])
    return MergedSuffixes(positions[suffixes.order], suffixes.block_of[suffixes.order])


def label_equal_windows(
    texts: RaggedArray, window_size: int, num_shards: int = 4
) -> RaggedArray:
    """Label every ``window_size``-byte window. Labels match if and only if the windows do."""
    terminators = _FIRST_TERMINATOR + np.arange(len(texts))
    symbols = texts.values.astype(np.min_scalar_type(terminators[-1]))
    symbols = np.insert(symbols, texts.bounds[1:], terminators)
    starts = texts.bounds[:-1] + np.arange(len(texts))
    sizes = texts.lengths + 1
    # Similar texts are adjacent, so round-robin sharding separates them and keeps each sort cheap.
    shard_positions = [
        concat_ranges(starts[k::num_shards], sizes[k::num_shards])
        for k in range(min(num_shards, len(texts)))
    ]
    merged = merge(
        [compute_bwt(symbols[positions], positions) for positions in shard_positions],
        window_size,
    )
    labels = np.empty(len(symbols), np.int64)
    labels[merged.positions] = merged.blocks
    window_counts = np.maximum(sizes - window_size, 0)
    return RaggedArray.of_lengths(
        labels[concat_ranges(starts, window_counts)], window_counts
    )


class _SuffixBlocks:
    """Partially sorted suffixes, grouped into blocks of rows that are still tied."""

    def __init__(self, keys: np.ndarray, sort_kind: str):
        self._sort_kind = sort_kind
        self._open_places = self.unsettled = np.arange(len(keys))
        self.order = np.empty(len(keys), np.int64)
        self.block_of = np.empty(len(keys), np.int64)
        self._arrange(keys)

    def split_by(self, successors: np.ndarray) -> None:
        """Refine each block by the blocks of ``successors``, one per row in ``unsettled``."""
        self._arrange(self.block_of[self.unsettled] << 32 | self.block_of[successors])

    def _arrange(self, keys: np.ndarray) -> None:
        sort_order = np.argsort(keys, kind=self._sort_kind)
        rows = self.unsettled[sort_order]
        is_block_start = run_start_mask(keys[sort_order])
        self.order[self._open_places] = rows
        self.block_of[rows] = np.maximum.accumulate(self._open_places * is_block_start)
        tied_indices = np.flatnonzero(~(is_block_start & np.roll(is_block_start, -1)))
        self._open_places, self.unsettled = (
            self._open_places[tied_indices],
            rows[tied_indices],
        )
