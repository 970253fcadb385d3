from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import neighbourhoods, signature_tree
from gaugelake.llm.arrays import RaggedArray
from gaugelake.llm.hashing import shingle_sets
from gaugelake.llm.near_dedup import drop_near_duplicates, jaccard_join
from gaugelake.llm.signature_tree import SignatureSearch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_random_words,
    ascii_lower,
    generate_text,
    split_words,
)

THRESHOLD = Fraction(3, 4)


def shingles(text) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets) -> dict:
    sizes = (
        ((i, j), (len(a & b), len(a) + len(b)))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return {
        pair: (n, total - n)
        for pair, (n, total) in sizes
        if n and n >= THRESHOLD * (total - n)
    }


def reference_near_dedup(rows) -> Counter:
    sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in find_similar_pairs(sets):
        if components[left] is not components[right]:
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    ids = [
        [rows[m][0] for m in component if rows[m][0] is not None]
        for component in components
    ]
    return Counter(
        (row[0], len(s), min(i, default=None)) for row, s, i in zip(rows, sets, ids)
    )


def build_shingle_sets(texts) -> RaggedArray:
    return shingle_sets(
        RaggedArray.of_binary(pa.array([text.encode() for text in texts], pa.binary())),
        5,
    )


def generate_near_duplicates() -> list[str]:
    """Generate near duplicates above and below the similarity threshold.

    Also includes a chain of overlapping texts and texts that share a footer.
    """
    texts = [
        replace_random_words(generate_text(1, 120), n, 1 + n % 6) for n in range(120)
    ]
    texts += [
        replace_random_words(generate_text(n // 2 + 10, 60 + n), n, n % 4)
        for n in range(80)
    ]
    words = generate_text(2, 400).split()
    texts += [" ".join(words[9 * n : 9 * n + 100]) for n in range(30)]
    texts += [" ".join(words[300 : 305 + n]) for n in range(40)]
    return texts + [
        f"{generate_text(500 + n, 1 + n % 12)} {generate_text(3, 30)}"
        for n in range(90)
    ]


@given(st.lists(st.text("aAbé \n\x00", max_size=40), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(row) for row in build_shingle_sets(texts)]
    for left, right in combinations([*range(len(texts))] * 2, 2):
        assert len(hashed[left] & hashed[right]) == len(
            shingles(texts[left]) & shingles(texts[right])
        )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1),
    st.sampled_from([4, 64]),
)
def test_search_finds_all_pairs_despite_bitmap_collisions(sets, bits):
    tokens = RaggedArray.of_lengths(
        np.array([t for s in sets for t in s]), [len(s) for s in sets]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signature_tree, "_MAX_BITS", bits)
        links = SignatureSearch(tokens, THRESHOLD).within(range(len(sets)))
    assert {tuple(sorted(link[:2])): link[2:] for link in links} == find_similar_pairs(
        sets
    )


def test_large_cluster_needs_few_comparisons_per_document():
    cluster = build_shingle_sets(
        [replace_random_words(generate_text(1, 200), n, 1) for n in range(1000)]
    )
    search = SignatureSearch(cluster, THRESHOLD, groups=range(1000))
    assert len(list(search.within(range(1000)))) == 999
    assert search.node_pairs < 10_000


def test_search_prunes_unrelated_clusters_early():
    pairs = build_shingle_sets(
        [replace_random_words(generate_text(n // 2, 40), n, n % 2) for n in range(1000)]
    )
    search = SignatureSearch(pairs, THRESHOLD)
    assert len(list(search.within(range(1000)))) == 500
    assert search.node_pairs < 10_000


def test_connected_components_match_reference(spark):
    rows = [*enumerate(generate_near_duplicates()), *EDGE_CASE_ROWS]
    components_df = jaccard_join(documents(spark, rows)).documents
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(rows)


def test_components_match_reference_with_oversized_neighbourhoods(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "_SAMPLED_SHARE", 0.3)
    monkeypatch.setattr(neighbourhoods, "_MAX_COMMON_SHINGLES", 200)
    rows = list(enumerate(generate_near_duplicates()))
    components_df = jaccard_join(documents(spark, rows), block_shingles=3000).documents
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == reference_near_dedup(rows)


def test_every_link_option_returns_each_similar_pair_once(spark):
    texts = list({shingles(text): text for text in generate_near_duplicates()}.values())
    result = jaccard_join(
        documents(spark, enumerate(texts)), every_link=True, block_shingles=6000
    )
    expected = find_similar_pairs([shingles(text) for text in texts])
    assert to_multiset(result.links) == Counter(
        (*pair, *sizes) for pair, sizes in expected.items()
    )


def test_dedup_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (2, "a b c d e f g h"),
        (3, "A b c d e f g"),
        (4, "a b c d e f"),
        (2, "a b c d e f g h"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (5, ""), (6, None), (None, rows[2][1])])
    )
    assert to_multiset(deduped_df, "doc_id") == {(2,): 1, (4,): 1, (5,): 1, (6,): 1}


def test_empty_input_returns_no_rows(spark):
    result = jaccard_join(documents(spark, []))
    assert result.documents.count() == result.links.count() == 0
