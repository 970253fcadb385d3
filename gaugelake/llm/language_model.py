"""Train a causal self-attention language model on a corpus and score whole texts with it.

The model uses a class-factored softmax (Goodman, 2001). A subword's probability is the probability
of its class, predicted from the preceding subwords, times its relative frequency within that class
in the training data. This normalises over the whole vocabulary at a fraction of the cost of a full
softmax.

Training covers every training token. In each round, all tasks start from the same weights and run
gradient descent on their own partition, and Spark averages the resulting weights. A short warm-up
runs first, because parameter averaging only works once the networks share the same features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import (
    Batches,
    RaggedArray,
    select_and_append_columns,
    concat_ranges,
    rebatch_by_size,
)
from gaugelake.llm.attention import AdamW, AttentionNetwork, NetworkConfig
from gaugelake.llm.subwords import (
    BATCH_BYTES,
    SubwordTokenizer,
    to_tokenizer_input,
    broadcast_vocabulary,
)
from gaugelake.llm.tables import IDENTITY_COLUMNS, text_hash
from gaugelake.sources.workspace import materialize

_WINDOWS_PER_STEP = 96
_WINDOWS_PER_SCORING_BATCH = 128
_ID_BATCH_BYTES = 4 * 2**20
_MAX_WARM_UP_PASSES = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Warm-up runs on a sample for at most ``warm_up_steps`` steps."""

    shape: NetworkConfig = NetworkConfig()
    rounds: int = 2
    rate: float = 0.004
    warm_up_steps: int = 500
    warm_up_rate: float = 0.015
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Network weights, plus each token id's embedding row, class and within-class log probability.

    The last id is a boundary token (BOS/EOS): it precedes each text and is predicted at its end.
    """

    shape: NetworkConfig
    weights: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, config: NetworkConfig, seed: int
    ) -> LanguageModel:
        """Initialise a model, binning ids by descending frequency into classes of similar mass.

        The rarest ids share embeddings.
        """
        smoothed_counts = token_counts + 0.01
        ids_by_frequency = np.argsort(-smoothed_counts, kind="stable")
        ranks = np.argsort(ids_by_frequency)
        n_shared = config.embeddings // 8
        embedding_rows = np.minimum(
            ranks, config.embeddings - n_shared + ranks % n_shared
        )
        cum_counts = np.concatenate([[0], np.cumsum(smoothed_counts[ids_by_frequency])])
        bounds = [0]
        for classes_left in range(config.classes, 1, -1):
            target = (
                cum_counts[bounds[-1]]
                + (cum_counts[-1] - cum_counts[bounds[-1]]) / classes_left
            )
            bounds.append(
                min(
                    np.searchsorted(cum_counts, target),
                    len(smoothed_counts) - classes_left + 1,
                )
            )
        classes = np.searchsorted(bounds, ranks, "right") - 1
        log_shares = np.log(
            smoothed_counts / np.bincount(classes, smoothed_counts)[classes]
        )
        return cls(
            config, config.initial_weights(seed), embedding_rows, classes, log_shares
        )

    def log10_probabilities(self, sequences: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each token sequence, including its EOS token."""
        network = AttentionNetwork(self.shape, self.weights)
        totals = np.zeros(len(sequences))
        for seq_indices, ids, mask in self.windows(sequences, self.shape.stride):
            log_probs = self.log_probabilities(network, ids, mask.shape[1])
            np.add.at(totals, seq_indices, (log_probs * mask).sum(1))
        return totals / math.log(10)

    def log_probabilities(
        self, network: AttentionNetwork, ids: np.ndarray, n_targets: int
    ) -> np.ndarray:
        """Return the natural log probabilities of the last ``n_targets`` ids in each window."""
        inputs, targets = ids[:, :-1], ids[:, -n_targets:]
        class_log_probs = network.log_probabilities(
            self.rows.take(inputs), self.classes.take(targets)
        )
        return class_log_probs + self.log_shares.take(targets)

    def windows(
        self,
        sequences: RaggedArray,
        stride: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sliding windows as (sequence indices, ``context + 1`` ids, target mask).

        The mask covers each window's trailing ids. A target counts only in the first window that
        contains it, where its context is longest. Positions past the end of a sequence are masked
        out, and no unmasked position attends to them.
        """
        context = self.shape.context
        boundary_id = len(self.rows) - 1
        boundary_positions = np.concatenate(
            [sequences.bounds, np.full(context, sequences.bounds[-1])]
        )
        stream = np.insert(sequences.values, boundary_positions, boundary_id)
        views = np.lib.stride_tricks.sliding_window_view(stream, context + 1)
        n_targets = sequences.lengths + 1
        n_windows = 1 + -(-np.maximum(n_targets - context, 0) // stride)
        seq_indices = np.repeat(np.arange(len(sequences)), n_windows)
        offsets = concat_ranges(0, n_windows) * stride
        starts = sequences.bounds[seq_indices] + seq_indices + offsets
        remaining = n_targets[seq_indices] - offsets
        is_overlapping = (offsets > 0) & (stride < context)
        batch_size = _WINDOWS_PER_STEP if rng else _WINDOWS_PER_SCORING_BATCH
        for overlap, is_selected in (
            (0, ~is_overlapping),
            (context - stride, is_overlapping),
        ):
            order = np.flatnonzero(is_selected)
            columns = np.arange(overlap, context)
            if rng:
                rng.shuffle(order)
            for batch_start in range(0, len(order), batch_size):
                batch_indices = order[batch_start : batch_start + batch_size]
                ids = views[starts[batch_indices]].astype(np.intp)
                yield seq_indices[batch_indices], ids, columns < remaining[
                    batch_indices, None
                ]

    def texts_of(self, batch: pa.RecordBatch) -> RaggedArray:
        """Unpack the token ids from a batch of ``encode_documents`` rows."""
        return RaggedArray.of_binary(batch["ids"], _token_id_dtype(len(self.rows) - 1))


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    config: TrainingConfig = TrainingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Train on the ``is_training`` rows and return ``doc_id, text_hash, n_subwords, score`` for all.

    The score is the log10 probability of the whole text, including EOS. Null text is treated as
    empty and scored on EOS alone. Every row is counted and scored regardless of its id, and
    identical texts get identical scores. With no training rows, the untrained model is used. Other
    columns are ignored, and empty input gives empty output. The weights, and therefore the scores,
    vary slightly with the input partitioning.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)
    encoded_df = materialize(encode_documents(docs, vocabulary_bc, is_training))
    model = train(
        encoded_df.filter("is_training"),
        SubwordTokenizer(*vocabulary_bc.value).size,
        config,
    )
    return score_texts(encoded_df, model)


def encode_documents(
    docs: DataFrame, vocabulary_bc: Broadcast, is_training: Column | None = None
) -> DataFrame:
    """Tokenize into ``doc_id, text_hash, is_training, ids``, with subword ids packed as bytes."""
    id_dtype = _token_id_dtype(SubwordTokenizer(*vocabulary_bc.value).size)

    def encode_partition(batches: Batches) -> Batches:
        tokenizer = SubwordTokenizer(*vocabulary_bc.value)
        for batch in rebatch_by_size(batches, "content", BATCH_BYTES):
            ids = tokenizer.encode(batch["content"])
            packed_ids = RaggedArray(
                ids.values.astype(id_dtype), ids.bounds
            ).to_binary()
            yield select_and_append_columns(
                batch, [*IDENTITY_COLUMNS, "is_training"], ids=packed_ids
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        F.lit(True if is_training is None else is_training).alias("is_training"),
        to_tokenizer_input("text").alias("content"),
    )
    return texts_df.mapInArrow(
        encode_partition, "doc_id long, text_hash long, is_training boolean, ids binary"
    )


def train(
    encoded_df: DataFrame,
    vocabulary_size: int,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on ``encode_documents`` output. It is read several times, so materialize it first."""
    token_counts = _count_token_ids(encoded_df, vocabulary_size)
    model = LanguageModel.untrained(token_counts, config.shape, config.seed)
    sample_hash = F.pmod(
        F.xxhash64(F.lit(config.seed), *IDENTITY_COLUMNS), F.lit(2**40)
    )
    token_budget = config.warm_up_steps * _WINDOWS_PER_STEP * config.shape.context
    sample_df = (
        encoded_df.filter(
            sample_hash < 2**40 * token_budget / max(1, int(token_counts.sum()))
        )
        .select("ids")
        .distinct()
    )
    warm_up_df = sample_df.repartition(1).sortWithinPartitions(F.xxhash64("ids"))
    model = _train_and_average(
        warm_up_df, model, config.warm_up_rate, config.seed, config.warm_up_steps
    )
    for round_index in range(config.rounds):
        round_df = encoded_df.filter(sample_hash % config.rounds == round_index)
        model = _train_and_average(
            round_df, model, config.rate / (round_index + 1), config.seed
        )
    return model


def score_texts(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score ``encode_documents`` output, returning ``doc_id, text_hash, n_subwords, score``."""
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(
        vars(model) | {"shape": vars(model.shape)}
    )

    def score_partition(batches: Batches) -> Batches:
        local_model = LanguageModel(
            **model_bc.value | {"shape": NetworkConfig(**model_bc.value["shape"])}
        )
        for batch in rebatch_by_size(batches, "ids", _ID_BATCH_BYTES):
            ids = local_model.texts_of(batch)
            scores = local_model.log10_probabilities(ids)
            yield select_and_append_columns(
                batch, IDENTITY_COLUMNS, n_subwords=ids.lengths, score=scores
            )

    return encoded_df.mapInArrow(
        score_partition, "doc_id long, text_hash long, n_subwords long, score double"
    )


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size)


def _count_token_ids(encoded_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(vocabulary_size + 1, np.int64)
        for batch in rebatch_by_size(batches, "ids", _ID_BATCH_BYTES):
            ids = RaggedArray.of_binary(batch["ids"], _token_id_dtype(vocabulary_size))
            totals += np.bincount(ids.values, minlength=len(totals))
            totals[-1] += len(ids)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "value": totals[totals > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "place long, value long"
    )
    return _sum_vectors(partial_counts_df, vocabulary_size + 1)


def _train_and_average(
    encoded_df: DataFrame,
    model: LanguageModel,
    learning_rate: float,
    seed: int,
    max_steps: int | None = None,
) -> LanguageModel:
    """Train each partition for one epoch or up to ``max_steps``, then average by token count."""

    def train_partition(batches: Batches) -> Batches:
        network = AttentionNetwork(model.shape, model.weights)
        rng = np.random.default_rng(seed)
        optimiser = AdamW(network.weights, learning_rate)
        n_tokens = 0
        chunks = map(model.texts_of, rebatch_by_size(batches, "ids", _ID_BATCH_BYTES))
        epochs = (
            [chunks] if max_steps is None else repeat(list(chunks), _MAX_WARM_UP_PASSES)
        )
        windows = (
            batch
            for epoch in epochs
            for chunk in epoch
            for batch in model.windows(chunk, model.shape.context, rng)
        )
        for _, ids, mask in islice(windows, max_steps):
            embedding_rows = model.rows.take(ids[:, :-1])
            targets = model.classes.take(ids[:, 1:])
            optimiser.step(network.gradient(embedding_rows, targets, mask))
            n_tokens += int(mask.sum())
        if n_tokens:
            scaled_weights = np.append(network.weights, 1).astype(np.float64) * n_tokens
            yield pa.record_batch(
                {"place": np.arange(len(scaled_weights)), "value": scaled_weights}
            )

    weights_df = encoded_df.select("ids").mapInArrow(
        train_partition, "place long, value double"
    )
    sums = _sum_vectors(weights_df, len(model.weights) + 1)
    return (
        replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )


def _sum_vectors(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors on the executors so the driver collects only one."""
    indices, sums = entries_df.groupBy("place").agg(F.sum("value")).toArrow().columns
    vector = np.zeros(size)
    vector[indices.to_numpy()] = sums.to_numpy()
    return vector
