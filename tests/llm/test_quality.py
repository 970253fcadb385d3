import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.llm.outliers import consistency_factor, robust_estimates, with_distances
from gaugelake.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    has_no_python_udfs,
    split_words,
)
from tests.support import create_df

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_quality_counts(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "A ", "#|\n", " \n", "\r\n", "🙂\t"]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 7], k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    stats_df = documents(spark, rows).select("doc_id", text_statistics(F.col("text")))
    assert has_no_python_udfs(stats_df)
    assert to_multiset(stats_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (i, *reference_quality_counts(text)) for i, text in rows
    )


def test_outlier_cluster_does_not_bias_robust_estimates(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal(
        [0, 0, 5], [[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]], 1600
    )
    values = np.vstack([inliers, rng.normal([3, -3, 5], 0.2, (400, 3))]).round(2)
    points_df = create_df(
        spark,
        [("g", *v) for v in values.tolist()],
        "g string, x double, y double, z double",
    )
    estimates = robust_estimates(points_df, "g", dict.fromkeys("xyz", 0.01))
    actual = np.array(
        with_distances(points_df, estimates, "g", "xyz")
        .select(*"xyz", "distance")
        .collect()
    )

    values, distances = actual[:, :3], actual[:, 3]
    nearest = values[np.argsort(distances)[:1500]]
    covariance = consistency_factor(3, 0.75) * np.cov(nearest.T)
    deviations = values - nearest.mean(0)
    expected_distances = np.sqrt(
        (deviations @ np.linalg.inv(covariance) * deviations).sum(1)
    )
    assert distances == pytest.approx(expected_distances, rel=0.05, abs=0.05)
    assert (distances > 8).sum() == (distances > 5).sum() == 400


def test_consistency_factor_restores_normal_variance():
    points = np.random.default_rng(0).normal(size=(200_000, 6))
    trimmed = points[np.argsort((points**2).sum(1))[:150_000]]
    assert trimmed.var() * consistency_factor(6, 0.75) == pytest.approx(1, abs=0.01)


def test_outliers_are_detected_per_source(spark, as_if_large):
    def make_menu_text(seed: int) -> str:
        return " | ".join(generate_text(seed, 80).split())

    rows = [(n, generate_text(n, 40 + 9 * n), "en", "news") for n in range(60)]
    rows += [(n, make_menu_text(n), "en", "tables") for n in range(60, 100)]
    rows += [(n, generate_text(n, 99), "de", f"small {n}") for n in range(100, 110)]
    bad_texts = [
        make_menu_text(1),
        generate_text(2, 99).upper(),
        " ".join(str(n**5) for n in range(50)),
        "buy now " * 50,
    ]
    rows += [
        (200 + n, text, "en", "news")
        for n, text in enumerate([*bad_texts, "too short"])
    ]
    rows += [
        (210, make_menu_text(3), "de", "only this"),
        (211, generate_text(4, 99), "en", "tables"),
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert has_no_python_udfs(quality_df)
    expected = Counter((i, i in (203, 204), i < 200) for i, *_ in rows)
    assert to_multiset(quality_df, "doc_id", "base_failed", "kept") == expected


def test_duplicate_lines_and_repeated_ngrams_each_cause_rejection(spark):
    # Synthetic input: short lines are shuffled so that few word 8-grams repeat.
    def make_shuffled_lines(n_distinct: int) -> str:
        words = generate_text(7, 3 * n_distinct).split()
        lines = [" ".join(words[3 * (n % n_distinct) :][:3]) for n in range(120)]
        return "\n".join(random.Random(0).sample(lines, len(lines)))

    def make_repeated_prefix_text(n_repeated: int) -> str:
        words = generate_text(8, 200).split()
        return " ".join(words + words[:n_repeated])

    rows = [(n, generate_text(n, 40 + 9 * n)) for n in range(60)]
    rows += [
        (60, make_shuffled_lines(120)),
        (61, make_shuffled_lines(90)),
        (62, make_repeated_prefix_text(20)),
    ]
    rows += [
        (100, make_shuffled_lines(60)),
        (101, make_shuffled_lines(30)),
        (102, make_repeated_prefix_text(40)),
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = Counter((i, i == 102, i < 100) for i, _ in rows)
    assert to_multiset(quality_df, "doc_id", "base_failed", "kept") == expected


def test_keeps_edge_case_rows_that_contain_prose(spark):
    filtered_df = drop_low_quality(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if len(split_words(r[1])) >= 20
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
