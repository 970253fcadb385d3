import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.llm.arrays import RaggedArray
from gaugelake.llm.attention import AttentionNetwork, NetworkConfig
from gaugelake.llm.language_model import LanguageModel, TrainingConfig, attention_scores
from gaugelake.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    split_words,
)

TINY_SHAPE = NetworkConfig(
    context=6, stride=4, width=4, hidden=5, embeddings=8, classes=3
)
SHORT_TRAINING = TrainingConfig(warm_up_steps=3)


def make_tiny_model() -> LanguageModel:
    return LanguageModel.untrained(np.arange(12.0) ** 2, TINY_SHAPE, seed=1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 8, (3, 6))
    targets = rng.integers(0, 3, (3, 6))
    loss_mask = rng.random((3, 6)) < 0.8
    weights = 3 * TINY_SHAPE.initial_weights(0).astype(np.float64)

    def loss(params):
        return (
            -AttentionNetwork(TINY_SHAPE, params)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert AttentionNetwork(TINY_SHAPE, weights).gradient(
        inputs, targets, loss_mask
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_attention_is_causal():
    network = AttentionNetwork(TINY_SHAPE, TINY_SHAPE.initial_weights(0))
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 7, 7, 7]])
    first, second = network.log_probabilities(inputs, np.zeros_like(inputs))
    assert first[:3] == pytest.approx(second[:3]) and first[3] != pytest.approx(
        second[3]
    )


def test_state_does_not_leak_between_batches():
    weights = TINY_SHAPE.initial_weights(0)
    rng = np.random.default_rng(0)
    network = AttentionNetwork(TINY_SHAPE, weights)
    for batch_size in (32, 32, 3, 32):
        inputs, targets = rng.integers(0, 8, (batch_size, 6)), rng.integers(
            0, 3, (batch_size, 6)
        )
        loss_mask = np.ones((batch_size, 6), bool)
        per_example_gradients = [
            AttentionNetwork(TINY_SHAPE, weights).gradient(
                inputs[[n]], targets[[n]], loss_mask[:1]
            )
            for n in range(batch_size)
        ]
        expected = pytest.approx(np.mean(per_example_gradients, 0), abs=1e-6)
        assert network.gradient(inputs, targets, loss_mask) == expected


def next_id_probabilities(model: LanguageModel, context: list[int]) -> np.ndarray:
    ids = np.arange(len(model.rows))
    window = np.pad(context, (0, TINY_SHAPE.context - len(context) + 1))
    windows = np.tile(window, (len(ids), 1))
    windows[:, len(context)] = ids
    return np.exp(
        model.log_probabilities(
            AttentionNetwork(TINY_SHAPE, model.weights), windows, 6
        )[:, len(context) - 1]
    )


def test_next_token_probabilities_sum_to_one():
    assert next_id_probabilities(make_tiny_model(), [11, 3, 9]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_probabilities_are_numerically_stable_with_large_logits():
    model = make_tiny_model()
    scaled_model = replace(model, weights=20 * model.weights)
    assert next_id_probabilities(scaled_model, [11, 3, 9]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_overlapping_windows_score_each_token_once():
    model = make_tiny_model()
    lengths = [0, 1, 5, 6, 9, 10, 0, 500]
    texts = RaggedArray.of_lengths(
        np.random.default_rng(0).integers(0, 11, sum(lengths)), lengths
    )

    def score_token_by_token(ids):
        tokens, total = [11, *ids, 11], 0.0
        for pos in range(len(ids) + 1):
            start = (
                max(0, (pos - TINY_SHAPE.context) // TINY_SHAPE.stride + 1)
                * TINY_SHAPE.stride
            )
            total += np.log10(
                next_id_probabilities(model, tokens[start : pos + 1])[tokens[pos + 1]]
            )
        return total

    assert model.log10_probabilities(texts) == pytest.approx(
        [*map(score_token_by_token, texts)], rel=1e-4
    )


def test_model_learns_dependency_on_earlier_word(spark):
    rng = random.Random(0)
    animal_by_colour = dict(
        zip("red blue green black white".split(), "cat dog bird fish horse".split())
    )

    def make_text(follows_pattern: bool) -> str:
        colours = rng.choices(list(animal_by_colour), k=100)
        keys = colours if follows_pattern else rng.sample(colours, len(colours))
        return "".join(
            f" {colour} is the {animal_by_colour[key]}"
            for colour, key in zip(colours, keys)
        )

    docs = documents(spark, [(n, make_text(n < 320)) for n in range(340)])
    scored = (
        attention_scores(docs, F.col("doc_id") < 300).filter("doc_id >= 300").collect()
    )
    pattern_scores = [row.score for row in scored if row.doc_id < 320]
    best_possible = 100 * math.log10(1 / 5)
    assert best_possible > np.mean(pattern_scores) > 1.2 * best_possible
    assert max(row.score for row in scored if row.doc_id >= 320) < 1.5 * min(
        pattern_scores
    )


@pytest.mark.parametrize("is_training", [True, False])
def test_edge_case_rows_get_finite_scores(spark, is_training):
    scored = attention_scores(
        documents(spark, EDGE_CASE_ROWS), F.lit(is_training), SHORT_TRAINING
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert (
        by_id[900].score == pytest.approx(by_id[901].score)
        and by_id[906].n_subwords > 30_000
    )


@pytest.mark.parametrize("frequent_words, smoothing", [(2**20, 1.0), (40, 0.5)])
def test_unigram_scores_match_reference(spark, frequent_words, smoothing):
    rows = [(n, generate_text(n, 5 * n)) for n in range(40)] + EDGE_CASE_ROWS
    tokens = [[*split_words(ascii_lower(text)), " "] for _, text in rows]
    train_counts = Counter(
        t for (i, _), row in zip(rows, tokens) if i is not None and i % 2 for t in row
    )
    total = train_counts.total() + smoothing * (len(train_counts) + 1)
    expected = [
        (
            sum(math.log10((train_counts[token] + smoothing) / total) for token in row),
            len(row),
            sum(token in train_counts for token in row),
        )
        for row in tokens
    ]
    scored_df = unigram_scores(
        documents(spark, rows), F.col("doc_id") % 2 == 1, smoothing, frequent_words
    )
    actual = scored_df.select("base_score", "n_tokens", "n_known").collect()
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))
    assert scored_df.first().train_tokens == train_counts.total()


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert unigram_scores(docs, F.lit(True)).count() == 0
    assert attention_scores(docs, F.lit(True), SHORT_TRAINING).count() == 0
