import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugelake.llm.packing import best_two_fit, pack_documents, assemble_sequences
from gaugelake.llm.subwords import DEFAULT_VOCABULARY, SubwordTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    "a",
    "é",
    "à",
    "7",
    "!",
    "'s",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "\x1c",
    "語",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def subwords(vocabulary) -> SubwordTokenizer:
    return SubwordTokenizer(
        vocabulary.read_text(), vocabulary.with_suffix(".tiktoken").read_bytes()
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_chunked_encoding_matches_reference_tokenizer(subwords, ids_of, texts):
    encoded = subwords.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert [row.tolist() for row in encoded] == [ids_of(text) for text in texts]


def test_two_byte_character_encoding_matches_reference_tokenizer(subwords, ids_of):
    texts = [f"a{c}1{c}.{c} {c}  {c}'s" for c in map(chr, range(0x800))]
    encoded = subwords.encode(pa.array([text.encode() for text in texts]))
    assert [row.tolist() for row in encoded] == [ids_of(text) for text in texts]


def test_best_two_fit_replaces_shortest_item_with_better_fitting_pair():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    bins, _ = best_two_fit(lengths, 10)
    assert np.bincount(bins, lengths).tolist() == [10, 10]


@given(st.lists(st.integers(1, 20), min_size=1))
def test_bins_are_packed_contiguously_within_capacity(lengths):
    bins, offsets = best_two_fit(np.array(lengths), 20)
    bin_sizes = Counter()
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += length
    assert (
        max(bin_sizes.values()) <= 20
        and sum(size <= 10 for size in bin_sizes.values()) <= 1
    )


def test_packed_sequences_contain_every_document_piece(spark, as_if_large, ids_of):
    rows = [(n, generate_text(n, n % 70)) for n in range(400)] + EDGE_CASE_ROWS
    rows += [(500 + n, " a" * (127 + n)) for n in range(-1, 2)]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for piece, end in enumerate(range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)):
            tokens = np.array(ids[max(0, end - 128) : end], "<u4")
            expected[
                doc_id, piece, end - len(tokens), len(tokens), zlib.crc32(tokens)
            ] += 1
    pieces_df = pack_documents(
        documents(spark, rows), 128, with_ids=True, pieces_per_lot=400
    )
    assert (
        to_multiset(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    packed = assemble_sequences(pieces_df).collect()
    unpacked = Counter(
        (doc_id, zlib.crc32(tokens))
        for row in packed
        for doc_id, tokens in zip(
            row.doc_ids, np.split(np.array(row.ids, "<u4"), row.offsets[1:])
        )
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected.elements())
    lengths = [len(row.ids) for row in packed]
    assert max(lengths) == 128 and np.mean(lengths) > 0.98 * 128


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0
