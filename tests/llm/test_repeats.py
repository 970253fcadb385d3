from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import bwt
from gaugelake.llm.arrays import RaggedArray
from gaugelake.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

TEXTS = st.lists(st.text("ab\x00", max_size=30).map(str.encode), min_size=1, max_size=9)


def reference_repeat_removal(rows, length) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        remove_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                remove_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(remove_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~remove_mask].tobytes()
        expected[
            doc_id, len(text), tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes
        ] += 1
    return expected


def run_repeat_removal(spark, rows, **options) -> Counter:
    result = remove_repeats(documents(spark, rows), **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    )


@settings(deadline=None)
@given(TEXTS)
def test_merged_bwt_matches_naive_suffix_array(texts):
    shards = [np.array([*text, 256 + index]) for index, text in enumerate(texts)]
    symbols = np.concatenate(shards).tolist()
    positions = RaggedArray.of_lengths(
        np.arange(len(symbols)), [len(shard) for shard in shards]
    )
    merged = bwt.merge(
        [bwt.compute_bwt(*shard) for shard in zip(shards, positions)], 31
    )
    assert merged.positions.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 13))
def test_windows_share_label_iff_equal(texts, length):
    labels = bwt.label_equal_windows(
        RaggedArray.of_binary(pa.array(texts)), length
    ).values.tolist()
    windows = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
    assert (
        len(set(zip(windows, labels, strict=True)))
        == len(set(windows))
        == len(set(labels))
    )


def test_repeat_removal_matches_reference(spark):
    passage = generate_text(1, 200).replace("é", "e")
    texts = [
        f"{generate_text(n, 30)}{n}{passage[: 397 + n]}{n}{generate_text(n + 50, 30)}"
        for n in range(2, 6)
    ]
    texts += [replace_random_words(generate_text(7, 900), n, 5) for n in range(4)]
    texts += [
        f"{generate_text(8, 80)} between {generate_text(8, 80)}",
        "ab" * 200,
        "ab" * 200 + "c",
        "cd" * 201,
    ]
    texts += [
        generate_text(906, 30_000)[70_000:150_000],
        "é" * 199,
        "z" * 400,
        "y" * 401,
    ]
    full_text = generate_text(9, 90)
    rows = [
        *enumerate([*texts, full_text, full_text[:250], full_text[250:]]),
        *EDGE_CASE_ROWS,
    ]
    assert run_repeat_removal(spark, rows) == reference_repeat_removal(rows, 400)


@pytest.mark.parametrize("length", [2, 45])
def test_finds_repeats_across_tiles_of_large_cluster(spark, as_if_large, length):
    base = generate_text(1, 60)
    rows = [
        (n, replace_random_words(replace_random_words(base, n % 70, 1), n + 100, 1))
        for n in range(140)
    ]
    rows += [(n, base) for n in range(200, 270)]
    assert run_repeat_removal(
        spark, rows, length=length, tile_bytes=500
    ) == reference_repeat_removal(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert not run_repeat_removal(spark, [])
