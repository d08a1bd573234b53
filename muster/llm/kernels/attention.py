"""A small causal self-attention language model with manual backpropagation.

A single attention head with a learned relative position bias feeds one hidden layer. The softmax
is class-factored (Goodman, 2001): the network predicts the next token's class, and the token's
probability within that class is estimated from counts. This gives a normalised distribution over
all ids at a fraction of the cost. Little accuracy is lost, because tokens in the same class occur
in similar contexts.
"""

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from muster.llm.kernels.token_classes import cluster_tokens, bucket_by_frequency
from muster.llm.support.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Upper bound on inputs to ``exp``, so softmax cannot overflow and needs no max subtraction.
_MAX_EXPONENT = 72.0
_TOKENS_PER_BATCH = 2048


@dataclass(frozen=True)
class ModelConfig:
    """Model architecture hyperparameters.

    Args:
        window: Attention window size, in tokens.
        stride: Number of tokens scored per window. Earlier tokens only provide context.
        width: Embedding dimension.
        n_hidden: Number of units in the hidden layer.
        n_classes: Number of token classes the network predicts.
        n_embeddings: Embedding table size. The most frequent tokens get their own row, and the
            rest share an eighth of the table.
        n_contexts: Number of preceding-token buckets used to cluster tokens into classes,
            allocated in the same way as the embeddings.
    """

    window: int = 20
    stride: int = 16
    width: int = 16
    n_hidden: int = 16
    n_classes: int = 64
    n_embeddings: int = 2048
    n_contexts: int = 256


class Windows(NamedTuple):
    """A batch of windows: embedding indices, target classes and a loss mask (0 for padding)."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray

    def select(self, rows: slice | np.ndarray) -> "Windows":
        """Return the windows at the given row indices."""
        return Windows(*(array[rows] for array in self))


class Vocabulary:
    """Count-based lookup tables for token ids. The id after the tokenizer's last is end-of-text.

    ``pair_counts`` holds how often the tokens of each embedding row follow each context.
    """

    def __init__(
        self, counts: np.ndarray, pair_counts: np.ndarray, config: ModelConfig
    ) -> None:
        self.shape, self.end_id = config, len(counts) - 1
        self.rows = bucket_by_frequency(counts, config.n_embeddings)
        self.classes = cluster_tokens(pair_counts, config.n_classes)[self.rows]
        smoothed = counts + 0.01
        self.class_counts = np.bincount(self.classes, smoothed, config.n_classes)
        self.log_shares = np.log(smoothed / self.class_counts[self.classes])

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Split texts into sliding windows and return them with each text's window offset.

        Every token and end-of-text marker is predicted exactly once. Texts are left-padded with
        end-of-text ids so that no window includes tokens from another text.
        """
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        left_pad = window - stride + 1
        n_windows = lengths // stride + 1
        padded_offsets = lengths_to_offsets(n_windows * stride + left_pad)
        padded_ids = np.full(padded_offsets[-1], self.end_id)
        padded_ids[concat_ranges(padded_offsets[:-1] + left_pad, lengths)] = ids

        local_starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        starts = np.repeat(padded_offsets[:-1], n_windows) + local_starts
        inputs = sliding_window_view(self.rows.take(padded_ids), window)[starts]
        targets = sliding_window_view(self.classes.take(padded_ids), stride)[
            starts + left_pad
        ]
        loss_mask = (
            np.arange(stride) <= (np.repeat(lengths, n_windows) - local_starts)[:, None]
        )
        return Windows(inputs, targets, loss_mask), lengths_to_offsets(n_windows)


class _Layers(NamedTuple):
    embeddings: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray


class _Activations(NamedTuple):
    seen: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    priors: np.ndarray
    totals: np.ndarray
    target_cells: np.ndarray


class Model:
    """A language model defined by a vocabulary and a flat weight array."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.weights = weights
        self.shape = vocabulary.shape
        window = self.shape.window
        stride = self.shape.stride
        self._distances = np.arange(window - stride, window)[:, None] - np.arange(
            window
        )
        self._shares = (vocabulary.class_counts / vocabulary.class_counts.sum()).astype(
            np.float32
        )

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int) -> "Model":
        """Initialise a model that predicts the unigram distribution."""
        n_weights = sum(map(prod, _layer_shapes(vocabulary.shape)))
        weights = (
            np.random.default_rng(seed).normal(0, 0.25, n_weights).astype(np.float32)
        )
        layers = _unflatten_layers(vocabulary.shape, weights)
        layers.output[:] = layers.class_bias[:] = 0
        layers.distance_bias[1:3] = 2, 1
        return cls(vocabulary, weights)

    def clip(self) -> None:
        """Clip the weights in place. Activations are bounded, so this bounds every exponent."""
        limit = _MAX_EXPONENT / (max(self.shape.width, self.shape.n_hidden) + 1)
        np.clip(self.weights, -limit, limit, out=self.weights)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        windows, window_offsets = self.vocabulary.windows(ids, offsets)
        layers = _unflatten_layers(self.shape, self.weights)
        log_probs = np.empty(window_offsets[-1])
        batch_size = _TOKENS_PER_BATCH // self.shape.stride + 1
        for start in range(0, len(log_probs), batch_size):
            batch = windows.select(slice(start, start + batch_size))
            state = self._forward(layers, batch)
            odds = state.odds.take(state.target_cells) * state.priors.take(
                batch.targets.ravel()
            )
            target_log_probs = (np.log(odds) - np.log(state.totals)).reshape(
                batch.counted.shape
            )
            log_probs[start : start + batch_size] = _row_sums(
                target_log_probs * batch.counted
            )
        log_shares = self.vocabulary.log_shares
        return (
            segment_sums(log_probs, window_offsets)
            + segment_sums(log_shares.take(ids), offsets)
            + log_shares[-1]
        ) / np.log(10)

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, averaged over window positions."""
        layers = _unflatten_layers(self.shape, self.weights)
        gradient = np.empty_like(self.weights)
        grads = _unflatten_layers(self.shape, gradient)
        state = self._forward(layers, windows)
        stride = self.shape.stride
        width = self.shape.width
        loss_weights = (windows.counted.ravel() / windows.counted.size).astype(
            gradient.dtype
        )

        # The error is odds * priors / totals - target. To save work, the priors and 1 / totals
        # factors are applied to smaller matrices instead.
        errors = state.odds
        target_priors = state.priors.take(windows.targets.ravel())
        errors.ravel()[state.target_cells] -= state.totals / target_priors
        scale = (loss_weights / state.totals)[:, None]
        grads.class_bias[:] = scale.ravel() @ errors * state.priors
        grads.output[:] = (state.hidden * scale).T @ errors * state.priors
        d_hidden = errors @ (layers.output * state.priors).T
        d_hidden *= (1 - state.hidden**2) * scale
        grads.from_token[:] = state.current.T @ d_hidden
        grads.from_context[:] = state.context.T @ d_hidden

        d_context = d_hidden @ layers.from_context.T
        expected_grad = _row_sums(d_context * state.context).reshape(-1, stride, 1)
        d_context = d_context.reshape(-1, stride, width)
        d_scores = d_context @ state.seen.mT
        d_scores -= expected_grad
        d_scores *= state.attention
        by_distance = (
            np.maximum(self._distances, 0).ravel(),
            d_scores.sum(axis=0).ravel(),
        )
        grads.distance_bias[:] = np.bincount(*by_distance)
        d_queries = (d_scores @ state.seen).reshape(-1, width) * (1 - state.queries**2)
        grads.query[:] = state.current.T @ d_queries

        d_embedded = state.attention.mT @ d_context
        d_embedded += d_scores.mT @ state.queries.reshape(-1, stride, width)
        d_current = d_hidden @ layers.from_token.T + d_queries @ layers.query.T
        d_embedded[:, -stride:] += d_current.reshape(-1, stride, width)
        rows = windows.inputs.ravel().astype(np.intp)
        for column, values in enumerate(d_embedded.reshape(-1, width).T):
            grads.embeddings[:, column] = np.bincount(
                rows, values, self.shape.n_embeddings
            )
        return gradient

    def _forward(self, layers: _Layers, windows: Windows) -> _Activations:
        stride = self.shape.stride
        width = self.shape.width
        embedded = layers.embeddings.take(windows.inputs, axis=0)
        current = embedded[:, -stride:].reshape(-1, width)
        queries = np.tanh(current @ layers.query)

        attention = np.exp(queries.reshape(-1, stride, width) @ embedded.mT)
        causal_mask = self._distances >= 0
        attention *= np.exp(layers.distance_bias[self._distances]) * causal_mask
        attention *= (1 / _row_sums(attention)).reshape(-1, stride, 1)
        context = (attention @ embedded).reshape(-1, width)

        hidden = np.tanh(current @ layers.from_token + context @ layers.from_context)
        odds = hidden @ layers.output
        np.exp(odds, out=odds)
        priors = self._shares * np.exp(layers.class_bias)
        target_idx = np.arange(0, odds.size, odds.shape[1]) + windows.targets.ravel()
        return _Activations(
            embedded,
            current,
            queries,
            attention,
            context,
            hidden,
            odds,
            priors,
            odds @ priors,
            target_idx,
        )


def _layer_shapes(config: ModelConfig) -> list[tuple[int, ...]]:
    return [
        (config.n_embeddings, config.width),
        (config.width, config.width),
        (config.window,),
        (config.width, config.n_hidden),
        (config.width, config.n_hidden),
        (config.n_hidden, config.n_classes),
        (config.n_classes,),
    ]


def _unflatten_layers(config: ModelConfig, flat: np.ndarray) -> _Layers:
    shapes = _layer_shapes(config)
    parts = np.split(flat, np.cumsum([prod(shape) for shape in shapes[:-1]]))
    return _Layers(*map(np.reshape, parts, shapes))


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis and flatten. For short rows, matmul is much faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )
