"""Vectorised 64-bit hashing of byte spans, words and word shingles over batches of texts."""

import numpy as np

from gaugelake.llm.arrays import RaggedArray, run_start_mask, concat_ranges

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte span."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks <<= (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
    return RaggedArray.of_lengths(
        mix64(mix64(chunks) + remaining.view(np.uint64)), chunk_counts
    ).sums()


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """Hash the words of each text in order, ignoring ASCII case."""
    in_word = ~is_space(texts.values)
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = span_hashes(lower_ascii(texts.values), starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, texts.bounds))


def shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = word_hashes(texts)
    padded_starts = words.bounds[:-1] + shingle_size * np.arange(len(words))
    padded = np.zeros(len(words.values) + shingle_size * (len(words) + 1), np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    hashes = padded[:-shingle_size]
    for offset in range(1, shingle_size):
        hashes = mix64(hashes) + padded[offset : offset - shingle_size]
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingles = RaggedArray.of_lengths(
        hashes[concat_ranges(padded_starts, counts)], counts
    )
    for row in shingles:
        row.sort()
    distinct = np.flatnonzero(run_start_mask(shingles.owners, shingles.values))
    return RaggedArray(
        shingles.values[distinct], np.searchsorted(distinct, shingles.bounds)
    )
