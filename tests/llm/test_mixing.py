from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugelake.llm.mixing import mix_sources, build_mixed_corpus
from gaugelake.llm.quotas import Pool, capped_targets, min_cost_max_flow
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

POOLS = st.builds(
    Pool, st.sampled_from([("a",), ("b",), ("a", "b"), ("b", "c")]), st.integers(0, 2)
)


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 60, "c": 930, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 180,
        "c": 790,
        None: 0,
    }
    assert capped_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }


@settings(deadline=None)
@given(
    st.lists(POOLS, max_size=3),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 5))),
)
def test_min_cost_max_flow_matches_brute_force_optimum(pools, quotas):
    def objective(flows):
        inflows = sum(map(Counter, flows), Counter())
        outflows = [(pool.size, sum(flow.values())) for pool, flow in zip(pools, flows)]
        if inflows - Counter(quotas) or any(n > 2 * size for size, n in outflows):
            return -1, 0
        costs = [
            -(-8 * (token + 1) // size) for size, n in outflows for token in range(n)
        ]
        return inflows.total(), -sum(costs)

    candidate_flows = [
        [
            dict(zip(sources, n))
            for n in product(range(2 * size + 1), repeat=len(sources))
        ]
        for sources, size in pools
    ]
    assert objective(min_cost_max_flow(pools, quotas, 2)) == max(
        map(objective, product(*candidate_flows))
    )


def test_mix_approximates_targets_and_is_deterministic_per_seed(spark, as_if_large):
    sources = ["hot"] * 6 + ["mid"] * 3 + [None]
    rows = [
        (n, generate_text(n, 10 + n % 50), "en", sources[n % 10]) for n in range(600)
    ]
    rows += [
        (600, generate_text(0, 40), "en", "tiny"),
        (601, generate_text(1, 40), "en", "unwanted"),
    ]
    weights = {"hot": 1, "mid": 2, None: 1, "tiny": 5}
    mix_df = mix_sources(documents(spark, rows), weights)
    totals_df = mix_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.sum("size"), F.max("copies"), F.min("copies")
    )
    for (
        source,
        source_size,
        target,
        taken,
        size,
        max_copies,
        min_copies,
    ) in totals_df.collect():
        assert source_size == size and abs(taken - target) <= 30
        assert (
            max_copies - min_copies <= 1
            and max_copies == {"tiny": 3, "unwanted": 0}.get(source, max_copies) <= 3
        )
    columns = "doc_id", "taken"
    assert to_multiset(mix_df, *columns) == to_multiset(
        mix_sources(documents(spark, rows[::-1], 7), weights), *columns
    )
    assert to_multiset(mix_df, *columns) != to_multiset(
        mix_sources(documents(spark, rows), weights, seed=1), *columns
    )


def test_multi_source_documents_are_assigned_to_avoid_oversampling(spark):
    tags = ["code"] * 10 + ["code web"] * 40 + ["web"] * 50
    docs = documents(
        spark, [(n, generate_text(n, 16), "en", tag) for n, tag in enumerate(tags)]
    )
    mix_df = mix_sources(
        docs, {"code": 1, "web": 1}, sources=F.split("source", " ")
    ).filter("copies > 0")
    expected = Counter((n, "code" if n < 50 else "web", 1) for n in range(100))
    assert to_multiset(mix_df, "doc_id", "source", "copies") == expected


def test_mixed_corpus_oversamples_non_blank_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    corpus_df = build_mixed_corpus(docs, {None: 1}, share=2)
    assert corpus_df.columns == docs.columns
    assert to_multiset(corpus_df, "doc_id", "text") == Counter(
        row for row in 2 * EDGE_CASE_ROWS if split_words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    mix_df = mix_sources(documents(spark, rows), {None: 1})
    assert to_multiset(mix_df, "doc_id", "target", "taken") == Counter(
        (i, 0.0, 0) for i, _ in rows
    )
