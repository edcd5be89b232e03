"""Forward and backward passes of a single-layer causal self-attention network in numpy.

Given the embeddings `x` of a window of tokens, the network predicts the class of each next token:

    attention = softmax(x Q (x K)' / sqrt(width) + bias[distance], future positions masked)
    hidden    = tanh(H [x, 1, attention x])
    classes   = softmax(O [hidden, 1])
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from conferente.llm.arrays import lengths_to_offsets

# Attention scores are clipped to this magnitude, so the softmax is stable without max subtraction.
_SCORE_LIMIT = 30.0
_TILE_COLUMNS = 832


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    Each window has `context` tokens and, during scoring, overlaps the previous one by `overlap`.
    The embedding table has `embeddings` entries: the most frequent tokens get one each, and all
    other tokens share the last. The defaults are small enough to train on and score a whole corpus
    on CPUs at about a microsecond per token.
    """

    context: int = 32
    overlap: int = 8
    embeddings: int = 2048
    width: int = 8
    hidden: int = 16
    classes: int = 64

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("windows must overlap by less than their length")

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter, in storage order."""
        return {
            "embedding": (self.width, self.embeddings),
            "query": (self.width, self.width),
            "key": (self.width, self.width),
            "distance_bias": (self.context,),
            "hidden": (self.hidden, self.width + 1 + self.width),
            "output": (self.classes, self.hidden + 1),
        }

    def named(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into views keyed by parameter name."""
        offsets = lengths_to_offsets([np.prod(shape) for shape in self.shapes.values()])
        parts = zip(self.shapes.items(), np.split(weights, offsets[1:-1]), strict=True)
        return {name: part.reshape(shape) for (name, shape), part in parts}


class _AttentionOutput(NamedTuple):
    """Attention activations. `features` stacks each token's embedding, a 1 and context vector."""

    features: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    total_attention: np.ndarray


class _PredictionOutput(NamedTuple):
    """Prediction head activations. `hidden` ends with a row of ones for the bias term."""

    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


class AttentionNetwork:
    """Causal self-attention network with its weights. Inputs have one row per window.

    Internally each token is a column, which keeps the inner loops of numpy and BLAS long. Attention
    is stored as one keys-by-queries matrix per window. Both softmaxes defer normalisation until it
    can be applied to a smaller array.
    """

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights
        self._named = architecture.named(weights)
        self._gradient = np.zeros_like(weights)
        self._named_gradient = architecture.named(self._gradient)
        positions = np.arange(architecture.context)
        self._distance = np.abs(positions[:, None] - positions)
        self._causal_mask = (positions[:, None] <= positions).astype(weights.dtype)

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target in `mask`, given the inputs so far."""
        indices = np.flatnonzero(mask)
        output = self._predict(self._attend(inputs).features.take(indices, axis=1))
        return np.log(
            output.odds.take(_cells(targets.take(indices))) / output.total_odds
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean loss over `mask`. The next call overwrites the result."""
        params = self._named
        grads = self._named_gradient
        attn = self._attend(inputs)
        hidden, d_logits, normalizer = self._predict(attn.features)
        d_logits.ravel()[_cells(targets)] -= normalizer
        scale = mask.ravel() / (normalizer * int(np.count_nonzero(mask)))
        grads["output"][:] = _tiled_matmul_transposed(d_logits, hidden * scale)

        d_hidden = _tiled_matmul(params["output"][:, :-1].T, d_logits)
        d_hidden *= (1 - np.square(hidden[:-1])) * scale
        grads["hidden"][:] = _tiled_matmul_transposed(d_hidden, attn.features)

        d_x = self._attention_gradient(
            attn, _tiled_matmul(params["hidden"].T, d_hidden)
        )
        embedding_ids = inputs.ravel().astype(np.intp)
        for grad_row, values in zip(grads["embedding"], d_x, strict=True):
            grad_row[:] = np.bincount(embedding_ids, values, len(grad_row))
        return self._gradient

    def _attend(self, inputs: np.ndarray) -> _AttentionOutput:
        params = self._named
        width = self.architecture.width
        by_window = self._by_window
        features = np.empty((2 * width + 2, inputs.size), self.weights.dtype)
        x = features[: width + 1]
        attended = features[width + 1 :]
        params["embedding"].take(inputs.ravel(), axis=1, out=x[:-1], mode="clip")
        x[-1] = 1
        queries = self._query_key().T @ x[:-1]
        attention = by_window(x[:-1]).mT @ by_window(queries)
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= np.exp(params["distance_bias"])[self._distance] * self._causal_mask
        # The weighted sum over the row of ones gives the softmax denominator.
        np.matmul(by_window(x), attention, out=by_window(attended))
        attended[:-1] /= attended[-1]
        return _AttentionOutput(features[:-1], queries, attention, attended[-1])

    def _attention_gradient(
        self, attn: _AttentionOutput, d_features: np.ndarray
    ) -> np.ndarray:
        """Store the attention parameter gradients and return the input embedding gradient."""
        params, grads = self._named, self._named_gradient
        width = self.architecture.width
        by_window = self._by_window
        x = attn.features[: width + 1]
        attended = attn.features[width + 1 :]
        d_x = d_features[:width]
        d_attended = d_features[width + 1 :] / attn.total_attention
        d_sums = np.vstack([d_attended, -(d_attended * attended).sum(axis=0)])
        d_scores = by_window(x).mT @ by_window(d_sums)
        d_scores *= attn.attention
        grads["distance_bias"][:] = np.bincount(
            self._distance.ravel(), d_scores.sum(0).ravel()
        )

        d_queries = np.empty_like(attn.queries)
        np.matmul(by_window(x[:-1]), d_scores, out=by_window(d_queries))
        d_query_key = x[:-1] @ d_queries.T * width**-0.5
        grads["query"][:] = d_query_key @ params["key"]
        grads["key"][:] = d_query_key.T @ params["query"]

        d_value_and_key = by_window(d_attended) @ attn.attention.mT
        d_value_and_key += by_window(attn.queries) @ d_scores.mT
        by_window(d_x)[:] += d_value_and_key
        return d_x + self._query_key() @ d_queries

    def _predict(self, features: np.ndarray) -> _PredictionOutput:
        hidden = np.empty(
            (self.architecture.hidden + 1, features.shape[1]), features.dtype
        )
        np.tanh(_tiled_matmul(self._named["hidden"], features), out=hidden[:-1])
        hidden[-1] = 1
        exp_logits = _tiled_matmul(self._named["output"], hidden)
        np.exp(exp_logits, out=exp_logits)
        return _PredictionOutput(
            hidden, exp_logits, np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
        )

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        return columns.reshape(len(columns), -1, self.architecture.context).swapaxes(
            0, 1
        )

    def _query_key(self) -> np.ndarray:
        """Fuse the query and key projections; with one head, only the queries need projecting."""
        return (
            self._named["query"] @ self._named["key"].T * self.architecture.width**-0.5
        )


def init_weights(
    architecture: Architecture, class_priors: np.ndarray, seed: int
) -> np.ndarray:
    """Return random weights that predict the class priors and attend mostly to recent tokens."""
    size = sum(np.prod(shape) for shape in architecture.shapes.values())
    weights = np.random.default_rng(seed).standard_normal(size, np.float32)
    weights *= architecture.width**-0.5
    params = architecture.named(weights)
    params["output"][:] = params["hidden"][:, architecture.width] = 0
    params["distance_bias"][:] = -np.log1p(np.arange(architecture.context))
    params["output"][:, -1] = np.log(class_priors)
    return weights


def _cells(targets: np.ndarray) -> np.ndarray:
    """Return the flat index of each token's target in a classes-by-tokens matrix."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _split_column_tiles(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a wide matrix into column tiles narrow enough for BLAS to multiply without copying."""
    return [
        matrix[:, i : i + _TILE_COLUMNS]
        for i in range(0, matrix.shape[1], _TILE_COLUMNS)
    ]


def _tiled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.empty((len(left), right.shape[1]), right.dtype)
    for tile, out_tile in zip(
        _split_column_tiles(right), _split_column_tiles(product), strict=True
    ):
        np.matmul(left, tile, out=out_tile)
    return product


def _tiled_matmul_transposed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right.T` tile by tile for two wide matrices."""
    tiles = zip(
        _split_column_tiles(left),
        _split_column_tiles(np.asfortranarray(right)),
        strict=True,
    )
    return sum(a @ b.T for a, b in tiles)
