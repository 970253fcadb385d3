"""Tests that compare the shared operators with brute-force reference implementations."""

import math
import random
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.operators import scans, set_blocks
from gaugelake.operators.components import connected_components
from gaugelake.operators.joins import skew_join, range_join
from gaugelake.operators.neighbours import find_nearest_neighbours
from gaugelake.operators.numbering import with_row_index
from gaugelake.operators.percentiles import compute_exact_percentiles
from gaugelake.operators.runs import RunSpec
from gaugelake.operators.set_groups import group_similar_sets
from gaugelake.operators.set_similarity import find_similar_sets
from gaugelake.operators.slices import SLICE_ROWS_SETTING, Slices
from gaugelake.session import session_defaults
from gaugelake.sources.workspace import materialize
from tests import support
from tests.support import assert_same_rows, collect_rows, create_df

POINT_SCHEMA = "key string, at long, value long"
POSITIONS = range(-900, 900)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple[int, int]]]:
    """Return sorted (position, value) pairs per key, with heavily skewed group sizes."""
    rng = random.Random(0)
    return {
        key: [
            (position, rng.choice([0, 0, 0, 1, 7]))
            for position in sorted(rng.sample(POSITIONS, size))
        ]
        for key, size in (("hot", 400), ("", 30), ("lone", 1))
    }


@pytest.fixture
def points(spark, groups):
    return create_df(
        spark, [(key, *point) for key in groups for point in groups[key]], POINT_SCHEMA
    )


def test_scans_match_brute_force(points, groups, any_slicing):
    slices = Slices(points, ["key"], "at")
    scan_specs = {
        "previous": scans.lag("value"),
        "following": scans.lead("at"),
        "up_to": scans.up_to(F.sum, "value"),
        "before": scans.agg_before(F.max, "value"),
        "after": scans.agg_after(F.min, "value"),
        "overall": scans.agg_over_group(F.sum, "value"),
    }
    expected = []
    for key, group in groups.items():
        positions, values = zip(*group)
        for index, position in enumerate(positions):
            preceding = values[:index]
            following = values[index + 1 :]
            lag_and_lead = (None, *values)[index], (*positions, None)[index + 1]
            aggregates = (
                sum(values) - sum(following),
                max(preceding, default=None),
                min(following, default=None),
            )
            expected.append((key, position, *lag_and_lead, *aggregates, sum(values)))
    assert_same_rows(
        slices.scan(slices.rows, **scan_specs).select("key", "at", *scan_specs),
        expected,
    )


def test_slice_sizes_stay_bounded_for_skewed_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    with session_defaults(spark, {SLICE_ROWS_SETTING: "1000"}):
        slices = Slices(spark.range(90_000).select(key, "id"), ["key"], "id")
    sizes = [
        size
        for (size,) in collect_rows(slices.rows.groupBy(slices.group).count(), "count")
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 2_500


def test_scan_handles_heavily_duplicated_position(spark, tiny_slices):
    positions = [*range(20), *[10] * 200]
    slices = Slices(
        create_df(spark, [("a", position, 1) for position in positions], POINT_SCHEMA),
        ["key"],
        "at",
    )
    result_df = slices.scan_other_positions(lower=scans.agg_before(F.sum, "value"))
    expected = [
        (position, sum(other < position for other in positions) or None)
        for position in positions
    ]
    assert_same_rows(result_df.select("at", "lower"), expected)


@pytest.mark.parametrize("min_points", [1, 4])
def test_runs_match_brute_force(points, groups, any_slicing, min_points):
    expected = []
    for key, group in groups.items():
        runs = [list(run) for _, run in groupby(group, key=lambda point: point[1])]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            if len(run) >= min_points:
                expected.append(
                    (key, run[0][1], run[0][0], run[-1][0], len(run), *next_run[0])
                )
    slices = Slices(points, ["key"], "at")
    assert_same_rows(
        RunSpec("value", min_points=min_points).find(slices, slices.rows), expected
    )


@pytest.mark.parametrize("place, column", [(0, "at"), (1, "value")])
def test_percentiles_match_nearest_rank_method(
    points, groups, any_slicing, place, column
):
    percentiles = {f"p{percent}": percent for percent in (1, 50, 95, 100)}
    expected = []
    for key, group in groups.items():
        values = sorted(point[place] for point in group)
        ranks = [
            math.ceil(percent * len(values) / 100) for percent in percentiles.values()
        ]
        expected.append((key, *[values[rank - 1] for rank in ranks]))
    assert_same_rows(
        compute_exact_percentiles(points, ["key"], column, percentiles), expected
    )


def test_skew_join_matches_regular_join(points):
    left_df = points.select("key", "value")
    right_df = points.select("key", "at").toDF("key", "other")
    result_df = skew_join(left_df, right_df, ["key"], "other", rows_per_block=25)
    columns = ["key", "value", "other"]
    expected_df = left_df.join(right_df, "key")
    assert_same_rows(
        result_df.groupBy(columns).count(), expected_df.groupBy(columns).count()
    )


def test_range_join_handles_empty_reversed_overlapping_and_huge_ranges(
    spark, points, groups
):
    bounds = [
        (0, 0),
        (9, 3),
        (-20, 40),
        (30, 31),
        (-700, 800),
        (-(2**63), 2**63 - 1),
        (100, 2**40),
    ]
    ranges_df = create_df(
        spark, [("hot", *pair) for pair in bounds], "key string, low long, high long"
    )
    joined_df = range_join(points, ranges_df, ["key"], "at", "low", "high")
    positions = [position for position, _ in groups["hot"]]
    expected = [
        (position, low, high)
        for position in positions
        for low, high in bounds
        if low <= position < high
    ]
    assert_same_rows(joined_df.select("at", "low", "high"), expected)


def test_row_index_is_contiguous_and_preserves_order(spark):
    input_df = spark.range(0, 900, 3, numPartitions=7).where(
        "id not between 200 and 500"
    )
    expected_ids = [row_id for row_id in range(0, 900, 3) if not 200 <= row_id <= 500]
    assert collect_rows(with_row_index(input_df, "place"), "place", "id") == list(
        enumerate(expected_ids)
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(1_000), 300)
    path = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *pairwise(path),
        *[(star[0], node) for node in star],
        *pairwise(cycle + cycle[:1]),
    ]
    result_df = connected_components(
        create_df(spark, edges + edges[:5], "one long, other long")
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def create_token_sets_df(spark, sets: list[set]):
    rows = [
        (set_id, len(tokens), sorted(tokens), 1 + set_id % 3)
        for set_id, tokens in enumerate(sets)
    ]
    return create_df(spark, rows, "id long, size long, tokens array<long>, weight long")


def find_similar_pairs(sets: list[set], min_similarity: Fraction) -> list[tuple]:
    return [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= max(3, min_similarity * len(left | right))
    ]


@pytest.fixture(scope="module")
def sets() -> list[set]:
    """Return sets of widely varying size with Zipf-distributed tokens, so most share the first few."""
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 81)]
    return [
        set(rng.choices(range(80), weights, k=rng.choice([2, 5, 9, 40])))
        for _ in range(150)
    ]


@pytest.mark.parametrize("limits", [{}, {"busy_holders": 5, "long_size": 12}])
@pytest.mark.parametrize("similarity", [Fraction(1, 10), Fraction(1, 2)])
def test_similarity_join_matches_brute_force(
    spark, sets, similarity, limits, monkeypatch
):
    monkeypatch.setattr(set_blocks, "TOKENS_PER_BLOCK", 200)
    result_df = find_similar_sets(
        create_token_sets_df(spark, sets), similarity, 3, **limits
    )
    pairs_df = result_df.select(
        F.least("left", "right"), F.greatest("left", "right"), "shared", "either"
    )
    assert (expected := find_similar_pairs(sets, similarity))
    assert_same_rows(pairs_df, expected)


def test_similarity_join_of_large_sets_shuffles_fewer_rows_than_all_pairs(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(30_240), 600)) for _ in range(4_000)]
    sets[1::500] = [
        set(sorted(tokens)[:110]) | set(range(-490 * n - 490, -490 * n))
        for n, tokens in enumerate(sets[::500])
    ]
    sets_df = materialize(create_token_sets_df(spark, sets))
    with support.measured(spark) as metrics:
        result_df = find_similar_sets(sets_df, Fraction(1, 10), 3)
        pairs = collect_rows(
            result_df.select(
                F.least("left", "right"), F.greatest("left", "right"), "shared"
            )
        )
    assert pairs == [(n, n + 1, 110) for n in range(0, 4_000, 500)]
    assert metrics["shuffleWriteRecords"] < math.comb(4_000, 2) / 2


def test_similarity_join_skips_large_sets_sharing_only_frequent_tokens(spark):
    sets = [{*range(200), 1_000 + n // 2} for n in range(20)]
    result_df = find_similar_sets(
        create_token_sets_df(spark, sets), Fraction(1, 2), 3, max_holders=10
    )
    assert collect_rows(result_df.select(F.least("left", "right"), "shared")) == [
        (n, 201) for n in range(0, 20, 2)
    ]


@pytest.mark.parametrize(
    "similarity, crowd", [(Fraction(1, 10), 40), (Fraction(2, 5), 20)]
)
def test_set_grouping_counts_edges_exactly_in_dense_groups(
    spark, sets, similarity, crowd
):
    components, weighted_degrees = list(range(len(sets))), [0] * len(sets)
    for left_id, right_id, *_ in find_similar_pairs(sets, similarity):
        weighted_degrees[left_id] += 1 + right_id % 3
        weighted_degrees[right_id] += 1 + left_id % 3
        min_label, max_label = sorted((components[left_id], components[right_id]))
        components = [
            min_label if component == max_label else component
            for component in components
        ]
    result_df = group_similar_sets(
        create_token_sets_df(spark, sets), similarity, 3, crowd
    )
    expected = list(zip(range(len(sets)), components, weighted_degrees))
    assert collect_rows(result_df, "id", "component", "partners") == expected


def test_set_grouping_does_not_enumerate_billion_edge_clique(spark):
    tokens_col = F.array(F.col("id"), *map(F.lit, (-1, -2, -3))).alias("tokens")
    clique_df = spark.range(45_000).select("id", tokens_col, F.lit(4), F.lit(1))
    result_df = group_similar_sets(
        clique_df.toDF("id", "tokens", "size", "weight"), Fraction(1, 10), 3
    )
    assert collect_rows(result_df.groupBy("component", "partners").count()) == [
        (0, 44_999, 45_000)
    ]


def test_nearest_neighbours_are_exact_at_full_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(120, 6))
    vectors[:40] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<float>"
    )
    result_pdf = find_nearest_neighbours(
        vectors_df, 3, recall=1, tolerance=0, cell_rows=16
    ).toPandas()
    similarities = vectors @ vectors.T - 9 * np.eye(120)
    ranked_similarities = -np.sort(-similarities, axis=1)
    assert len(result_pdf.drop_duplicates(["id", "neighbour"])) == 360
    assert np.allclose(
        result_pdf["similarity"],
        similarities[result_pdf["id"], result_pdf["neighbour"]],
        atol=1e-6,
    )
    assert np.allclose(
        result_pdf["similarity"],
        ranked_similarities[result_pdf["id"], result_pdf["place"] - 1],
        atol=1e-6,
    )


def test_nearest_neighbours_meet_recall_target_on_many_weakly_correlated_vectors(spark):
    rng = np.random.default_rng(0)
    num_vectors = 40_000
    vectors = rng.normal(size=(num_vectors // 4, 84)).repeat(4, axis=0) + rng.normal(
        size=(num_vectors, 84)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors_df = materialize(
        create_df(spark, enumerate(vectors), "id long, vector array<float>")
    )
    result_pdf = find_nearest_neighbours(vectors_df, 3).toPandas()
    assert len(result_pdf) == 3 * num_vectors
    ranked_similarities = -np.sort(-vectors[:1_000] @ vectors.T, axis=1)
    sample_pdf = result_pdf[result_pdf["id"] < 1_000]
    assert (
        sample_pdf["similarity"]
        >= ranked_similarities[sample_pdf["id"], sample_pdf["place"]] - 0.05
    ).mean() >= 0.9
