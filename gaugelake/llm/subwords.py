"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugelake.llm.arrays import RaggedArray
from gaugelake.llm.expressions import to_utf8_bytes
from gaugelake.llm.hashing import is_space

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word in a batch is encoded once, so larger batches are more efficient.
BATCH_BYTES = 8 * 2**20

# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are always split between these two characters, so no chunk can contain the separator.
_SEPARATOR = "! "
_MAX_PLAIN_CHUNK_LENGTH = 128


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file and its sibling ``.tiktoken`` ranks file, if one exists.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    ranks_path = tokenizer_path.with_suffix(".tiktoken")
    vocabulary = tokenizer_path.read_text(encoding="utf-8"), (
        ranks_path.read_bytes() if ranks_path.exists() else None
    )
    return spark.sparkContext.broadcast(vocabulary)


def to_tokenizer_input(text_column: str) -> Column:
    """Convert a text column to bytes for ``SubwordTokenizer``.

    Null is treated as empty, and invalid UTF-8 sequences are replaced.
    """
    return to_utf8_bytes(F.make_valid_utf8(text_column))


class SubwordTokenizer:
    """Encode text to the same ids as ``tokenizers``, without adding or recognising special tokens.

    Providing the same vocabulary as tiktoken ``ranks`` makes encoding about ten times faster. No
    token spans a visible character and the whitespace after it, so texts are split into chunks at
    those boundaries, and the deduplicated chunks are encoded in a single tiktoken call.
    """

    def __init__(self, definition: str, ranks: bytes | None):
        self._definition = definition
        self._ranks = ranks

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return self._tokenizer.get_vocab_size()

    def encode(self, column: pa.Array) -> RaggedArray:
        """Encode each text in a binary column as uint32 token ids."""
        if self._ranks is None:
            return self._encode_any(column)
        texts = RaggedArray.of_binary(column)
        chunk_offsets = _chunk_bounds(texts)
        chunks = (
            RaggedArray(texts.values, chunk_offsets).to_binary().dictionary_encode()
        )
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(chunk_offsets, texts.bounds)]
        )

    def _encode_chunks(self, column: pa.Array) -> RaggedArray:
        # tiktoken is slow on long chunks and may classify newer Unicode characters differently,
        # so fall back to tokenizers for long chunks and those with 3- or 4-byte characters.
        chunks = RaggedArray.of_binary(column)
        is_plain = chunks.lengths <= _MAX_PLAIN_CHUNK_LENGTH
        wide_char_offsets = np.flatnonzero(chunks.values >= 0xE0)
        is_plain[np.searchsorted(chunks.bounds, wide_char_offsets, "right") - 1] = False
        plain_chunks = column.filter(is_plain)
        fallback_chunks = column.filter(~is_plain)
        parts = self._encode_plain(plain_chunks), self._encode_any(fallback_chunks)
        combined = RaggedArray.of_lengths(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )
        row_numbers = np.where(
            is_plain, np.cumsum(is_plain), len(parts[0]) + np.cumsum(~is_plain)
        )
        return combined.take(row_numbers - 1)

    def _encode_plain(self, column: pa.Array) -> RaggedArray:
        delimited = pc.binary_join_element_wise(column, b"", _SEPARATOR.encode())
        joined = RaggedArray.of_binary(delimited).values.tobytes().decode()
        ids = self._by_rank.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._by_rank.max_token_value
        return RaggedArray.of_lengths(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_any(self, column: pa.Array) -> RaggedArray:
        rows = [
            np.array(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                np.uint32,
            )
            for text in column.to_pylist()
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *rows])
        return RaggedArray.of_lengths(ids, [len(row) for row in rows])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "chunks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: len(ranks)},
        )


def _chunk_bounds(texts: RaggedArray) -> np.ndarray:
    """Return offsets of text boundaries and whitespace after a visible 1- or 2-byte character."""
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space(data[1:])
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
