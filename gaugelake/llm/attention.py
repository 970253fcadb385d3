"""A small causal self-attention network in NumPy, with backpropagation and an optimiser.

The network has one block: an attention head with a learned relative position bias, then a
feed-forward layer, each with a residual connection. It predicts the *class* of the next token.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

# Logits are computed in base 2 because exp2 is twice as fast as exp.
_NATS_PER_BIT = math.log(2)

# Without weight decay, logits grow until their exponentials overflow or become slow subnormals.
_WEIGHT_DECAY = 0.04

# A softmax denominator within this factor of 1 is numerically safe.
_MAX_SOFTMAX_SUM = 1e18

# Small enough that BLAS multiplies the operands directly, without packing them first.
_WINDOWS_PER_MATMUL = 16

_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Windows overlap by ``context - stride`` tokens when scoring."""

    context: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 32
    embeddings: int = 2048
    classes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.embeddings < 8:
            raise ValueError(
                "stride must be from 1 to context, and embeddings at least 8"
            )
        if self.width % 2:
            raise ValueError("width must be even")

    def parts(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each matrix in the flat weight vector, in storage order."""
        return {
            "embedding": (self.embeddings, self.width),
            "nearness": (1, self.context),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "widen": (self.hidden, self.width),
            "narrow": (self.width, self.hidden),
            "output": (self.classes, self.width),
        }

    def activations(self, num_targets: int) -> dict[str, tuple[int, int]]:
        """Return the activation shapes for predicting a window's last ``num_targets`` positions."""
        model_width_names = "queries", "shares", "gathered", "mixed", "result", "scale"
        return dict.fromkeys(model_width_names, (num_targets, self.width)) | {
            "inputs": (self.context, self.width),
            "keys": (self.width, self.context),
            "attention": (num_targets, self.context),
            "d_scores": (num_targets, self.context),
            "active": (num_targets, self.hidden),
            "odds": (num_targets, self.classes),
        }

    def views(self, weights: np.ndarray) -> SimpleNamespace:
        """Return the weight matrices by name, as views that share memory with ``weights``."""
        ends = np.cumsum([math.prod(shape) for shape in self.parts().values()])
        chunks = zip(self.parts().items(), np.split(weights, ends[:-1]))
        return SimpleNamespace(
            **{name: chunk.reshape(shape) for (name, shape), chunk in chunks}
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with attention biased towards the nearest tokens."""
        num_weights = sum(math.prod(shape) for shape in self.parts().values())
        weights = np.random.default_rng(seed).normal(
            0, 0.5 / math.sqrt(self.width), num_weights
        )
        self.views(weights).nearness[0] = -2 * np.log(
            np.maximum(np.arange(self.context), 1)
        )
        return weights.astype(np.float32)


class AttentionNetwork:
    """Predicts ``targets`` for the last positions of windows of ``input_ids`` (embedding indices).

    Activations have shape (windows, positions, features). On matrices this small, BLAS is three
    times slower if the right operand is a transposed view, so every matmul here avoids that.
    """

    def __init__(self, shape: NetworkConfig, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.copy()
        self._gradient = np.zeros_like(weights)
        self._w, self._d = shape.views(self.weights), shape.views(self._gradient)
        self._embedding_pairs = np.arange(self._w.embedding.size // 2).reshape(
            shape.embeddings, -1
        )
        distances = np.arange(shape.context)[:, None] - np.arange(shape.context)
        self._is_visible = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._batch_size = None
        self._at = SimpleNamespace()

    def log_probabilities(
        self, input_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, given its window up to that position."""
        acts = self._forward(input_ids, targets.shape[1])
        target_exp_logits = (
            acts.odds.take(self._places(targets)) + np.finfo(acts.odds.dtype).tiny
        )
        return np.log(target_exp_logits) - np.log(acts.totals)

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean loss over the targets selected by ``loss_mask``.

        Expects one target per position. The next call overwrites the returned array.
        """
        params = self._w
        grads = self._d
        acts = self._forward(input_ids, self.shape.context)
        acts.odds.ravel()[self._places(targets)] -= acts.totals
        acts.scale[:] = (loss_mask / (acts.totals * int(loss_mask.sum())))[..., None]
        # Gradients reuse activation buffers that are no longer needed but still in the CPU cache.
        acts.result *= acts.scale
        grads.output[:] = _sum_outer_products(acts.result, acts.odds).T
        d_result = _batch_matmul(acts.odds, params.output, out=acts.result)
        d_result *= acts.scale

        grads.narrow[:] = _sum_outer_products(d_result, acts.active)
        relu_mask = acts.active > 0
        d_hidden = _batch_matmul(d_result, params.narrow, out=acts.active)
        d_hidden *= relu_mask
        grads.widen[:] = _sum_outer_products(acts.mixed, d_hidden).T
        d_inputs = _batch_matmul(d_hidden, params.widen, out=acts.mixed)
        d_inputs += d_result

        grads.value[:] = _sum_outer_products(d_inputs, acts.gathered)
        d_weighted_sum = _batch_matmul(d_inputs, params.value, out=d_result)
        d_weighted_sum *= acts.shares
        d_scores = np.matmul(d_weighted_sum, acts.keys, out=acts.d_scores)
        acts.gathered *= d_weighted_sum
        d_scores -= _row_sums(acts.gathered)[..., None]
        d_scores *= acts.attention
        d_inputs += np.matmul(
            _batch_transpose(acts.attention), d_weighted_sum, out=acts.gathered
        )

        grads.nearness[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(0).ravel()
        )
        acts.queries *= _NATS_PER_BIT
        d_inputs += np.matmul(
            _batch_transpose(d_scores), acts.queries, out=acts.gathered
        )
        d_queries = np.matmul(d_scores, acts.inputs, out=acts.queries)
        grads.query_key[:] = _sum_outer_products(d_queries, acts.inputs)
        d_inputs += _batch_matmul(d_queries, params.query_key, out=acts.gathered)

        grads.embedding[:] = 0
        pair_indices = self._embedding_pairs.take(input_ids, axis=0)
        np.add.at(
            _view_as_complex(grads.embedding),
            pair_indices.ravel(),
            _view_as_complex(d_inputs),
        )
        return self._gradient

    def _forward(self, input_ids: np.ndarray, num_targets: int) -> SimpleNamespace:
        params = self._w
        acts = self._activations(len(input_ids), num_targets)
        params.embedding.take(input_ids, axis=0, out=acts.inputs, mode="clip")
        acts.keys[:] = _batch_transpose(acts.inputs)
        acts.mixed[:] = acts.inputs[:, -num_targets:]
        _batch_matmul(acts.mixed, params.query_key.T / _NATS_PER_BIT, acts.queries)
        position_factors = (
            np.exp(params.nearness[0])[self._distances] * self._is_visible
        )[-num_targets:]
        exp_sums = _exponentiate_logits(
            lambda: np.matmul(acts.queries, acts.keys, out=acts.attention),
            position_factors,
        )
        acts.shares[:] = 1 / exp_sums[..., None]
        np.matmul(acts.attention, acts.inputs, out=acts.gathered)
        acts.gathered *= acts.shares
        acts.mixed += _batch_matmul(acts.gathered, params.value.T, acts.result)
        _batch_matmul(acts.mixed, params.widen.T, acts.active).clip(
            0, np.inf, out=acts.active
        )
        _batch_matmul(acts.active, params.narrow.T, acts.result)
        acts.result += acts.mixed
        acts.totals = _exponentiate_logits(
            lambda: _batch_matmul(
                acts.result, params.output.T / _NATS_PER_BIT, acts.odds
            )
        )
        return acts

    def _activations(self, num_windows: int, num_targets: int) -> SimpleNamespace:
        """Return activation buffers, reused across same-sized batches to avoid page faults."""
        if self._batch_size != (num_windows, num_targets):
            shapes = self.shape.activations(num_targets)
            dtype = self.weights.dtype
            buffers = {
                name: _empty_aligned((num_windows, *shape), dtype)
                for name, shape in shapes.items()
            }
            self._batch_size, self._at = (num_windows, num_targets), SimpleNamespace(
                **buffers
            )
        return self._at

    def _places(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target in the flattened logits."""
        num_classes = self.shape.classes
        return (
            np.arange(0, num_classes * targets.size, num_classes).reshape(targets.shape)
            + targets
        )


class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._sum = np.zeros_like(weights)
        self._square_sum = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step."""
        # The offset keeps the moments of unused embeddings from decaying into slow subnormals.
        update = gradient + 1e-15
        self._steps += 1
        self._sum *= 0.9
        self._sum += update
        self._square_sum *= 0.99
        self._square_sum += np.square(update, out=update)
        bias_correction1 = (1 - 0.9**self._steps) / 0.1
        bias_correction2 = (1 - 0.99**self._steps) / 0.01
        np.sqrt(self._square_sum, out=update)
        update += 1e-7
        np.divide(self._sum, update, out=update)
        update *= self._rate * math.sqrt(bias_correction2) / bias_correction1
        self._weights *= 1 - self._rate * _WEIGHT_DECAY
        self._weights -= update


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so no vector load spans two lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)


def _blocks(values: np.ndarray) -> np.ndarray:
    """Return a view that stacks up to ``_WINDOWS_PER_MATMUL`` windows into each matrix."""
    num_windows, _, num_features = values.shape
    return values.reshape(
        num_windows // math.gcd(num_windows, _WINDOWS_PER_MATMUL), -1, num_features
    )


def _batch_matmul(
    values: np.ndarray, matrix: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Multiply the feature vector at each position by ``matrix``, writing to ``out``."""
    np.matmul(_blocks(values), np.ascontiguousarray(matrix), out=_blocks(out))
    return out


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over all windows and positions."""
    return (_batch_transpose(_blocks(left)) @ _blocks(right)).sum(0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. Multiplying by a ones vector is several times faster than ``sum``."""
    num_windows, seq_len, num_features = values.shape
    return (
        values.reshape(-1, num_features) @ np.ones(num_features, values.dtype)
    ).reshape(num_windows, seq_len)


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """Return a flat complex view, so that a scatter-add updates two features at a time."""
    return values.ravel().view(np.promote_types(values.dtype, np.complex64))


def _exponentiate_logits(
    compute_logits: Callable[[], np.ndarray], factors: np.ndarray | None = None
) -> np.ndarray:
    """Apply exp2 to the logits in place and return the row sums.

    The row maximum is subtracted only when needed for numerical stability.
    """

    def exp_and_sum(logits: np.ndarray) -> np.ndarray:
        exp_logits = np.exp2(logits, out=logits)
        if factors is not None:
            exp_logits *= factors
        return _row_sums(exp_logits)

    with np.errstate(over="ignore", invalid="ignore"):
        exp_sums = exp_and_sum(compute_logits())
    if 1 / _MAX_SOFTMAX_SUM < exp_sums.min() and exp_sums.max() < _MAX_SOFTMAX_SUM:
        return exp_sums
    logits = compute_logits()
    logits -= logits.max(
        -1, keepdims=True, where=factors is None or factors > 0, initial=-np.inf
    )
    return exp_and_sum(np.minimum(logits, 0, out=logits))
