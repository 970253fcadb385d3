"""Document scoring with a smoothed unigram language model, the baseline for other models."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    select_and_append_columns,
    rebatch_by_size,
)
from gaugelake.llm.hashing import word_hashes
from gaugelake.llm.tables import (
    IDENTITY_COLUMNS,
    select_identity_and_content,
    collect_most_frequent,
)
from gaugelake.sources.workspace import materialize

_EOS_TOKEN = 0
_BATCH_BYTES = 2**19
_COUNTING_BATCH_BYTES = 32 * 2**20

_PARTIAL_SCORES_SCHEMA = "doc_id long, text_hash long, n_tokens long, n_known long, logs double, rare array<long>"


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 1.0,
    frequent_words: int = 2**20,
) -> DataFrame:
    """Return ``doc_id, text_hash, n_tokens, n_known, train_tokens, base_score`` for each row.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token. Given ``N`` training
    tokens and a vocabulary of size ``V``, a token with count ``c`` has probability
    ``(c + k) / (N + k * (V + 1))``, where ``k`` is ``smoothing``. The score is the sum of the log10
    probabilities. Words are identified by their 64-bit hashes. Up to ``frequent_words`` counts are
    broadcast, which removes hot keys from the join that looks up the remaining words.

    Null text produces only the EOS token, and long texts are not truncated. Every row is counted
    and scored regardless of its id. If there are no training rows, all scores are 0. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    training_texts = select_identity_and_content(docs.where(is_training)).select(
        "content"
    )
    partial_counts = training_texts.mapInArrow(_count_tokens, "word long, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    frequent_counts = [
        column.to_numpy()
        for column in collect_most_frequent(counts, frequent_words).columns
    ]
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(frequent_counts)

    partial_scores = select_identity_and_content(docs).mapInArrow(
        lambda batches: _score_frequent_tokens(batches, broadcast_counts, smoothing),
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = partial_scores.select("row", F.explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(1 + F.col("count") / smoothing)).alias("rare_logs"),
    )
    unseen_log_prob = np.log10(
        smoothing / (total_tokens + smoothing * (vocab_size + 1))
    ).item()
    combined_scores = (
        partial_scores.drop("rare")
        .join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
    )
    return combined_scores.select(
        *IDENTITY_COLUMNS,
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            F.col("logs") + F.col("rare_logs") + F.col("n_tokens") * unseen_log_prob
        ).alias("base_score"),
    )


def _tokens(batch: pa.RecordBatch) -> RaggedArray:
    words = word_hashes(RaggedArray.of_binary(batch["content"]))
    tokens = np.insert(words.values.view(np.int64), words.bounds[1:], _EOS_TOKEN)
    return RaggedArray.of_lengths(tokens, words.lengths + 1)


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "content", _COUNTING_BATCH_BYTES):
        token_arrays = [
            _tokens(sub_batch).values
            for sub_batch in rebatch_by_size([batch], "content", _BATCH_BYTES)
        ]
        yield pa.record_batch(
            list(np.unique(np.concatenate(token_arrays), return_counts=True)),
            ["word", "count"],
        )


def _score_frequent_tokens(
    batches: Batches, broadcast_counts: Broadcast, smoothing: float
) -> Batches:
    """Sum the log10 probability ratios of each document's frequent tokens to an unseen token.

    Tokens missing from ``broadcast_counts`` are returned in the ``rare`` column.
    """
    words, counts = broadcast_counts.value
    vocab_index = pd.Index(words)
    log_ratios = np.log10(1 + np.append(counts, 0) / smoothing)
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        tokens = _tokens(batch)
        vocab_positions = vocab_index.get_indexer(tokens.values)
        rare_indices = np.flatnonzero(vocab_positions < 0)
        rare_bounds = np.searchsorted(rare_indices, tokens.bounds)
        yield select_and_append_columns(
            batch,
            IDENTITY_COLUMNS,
            n_tokens=tokens.lengths,
            n_known=tokens.lengths - np.diff(rare_bounds),
            logs=RaggedArray(log_ratios[vocab_positions], tokens.bounds).sums(),
            rare=pa.ListArray.from_arrays(rare_bounds, tokens.values[rare_indices]),
        )
