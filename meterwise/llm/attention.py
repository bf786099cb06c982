"""A one-layer causal self-attention language model: the arithmetic that tasks run on their rows."""

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterwise.llm.batches import concat_aranges, sizes_to_offsets

_WINDOWS_PER_BATCH = 256
# Scores are held within this bound, so that their exponentials stay finite.
_MAX_SCORE = 30
# Adam's decay rates and its guard against division by zero.
_BETA1, _BETA2, _EPSILON = 0.9, 0.99, 1e-7


@dataclass(frozen=True)
class Architecture:
    """The sizes of a model. A ``window`` scores its last ``stride`` tokens; the rest is context."""

    width: int = 8
    window: int = 16
    stride: int = 12
    n_classes: int = 32
    n_embeddings: int = 2048

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must lie between 1 and the window")


@dataclass(frozen=True)
class Windows:
    """Overlapping windows of documents, in which every token is a target exactly once.

    A row of ``ids`` is one longer than a window, as each position predicts the next id. ``is_real``
    tells targets from the padding after a document's end, and ``owners`` numbers the documents.
    """

    ids: np.ndarray
    is_real: np.ndarray
    owners: np.ndarray


class AttentionModel:
    """Predicts a subword from the subwords before it.

    Each position embeds its token and its place, and attends with one head to itself and to the
    positions before it. With one head the key projection folds into the query matrix, and the value
    projection into the output matrix, so neither is stored. The output is a two-level softmax
    (Goodman, 2001): the network picks one of a few classes of equal mass, and the subword's share
    of its class comes from the corpus ``counts``. The rarest subwords share one embedding.
    """

    def __init__(
        self, counts: np.ndarray, end_id: int, architecture: Architecture, seed: int
    ):
        self.end_id = end_id
        self.architecture = architecture
        shares = (counts + 0.5) / (counts + 0.5).sum()
        by_count = np.argsort(-counts, kind="stable")
        ranks = np.argsort(by_count)
        mass_before = (np.cumsum(shares[by_count]) - shares[by_count])[ranks]
        bins = (mass_before * architecture.n_classes).astype(np.int64)
        self._classes = np.unique(bins, return_inverse=True)[1]
        class_shares = np.bincount(self._classes, shares)
        self._log_in_class = np.log(shares / class_shares[self._classes])
        self._embedding_rows = np.minimum(ranks, architecture.n_embeddings - 1)

        width = architecture.width
        window = architecture.window
        stride = architecture.stride
        may_see = np.tri(window, dtype=np.float32)[-stride:].T
        self._causal_mask = np.tile(may_see, _WINDOWS_PER_BATCH)
        self._shapes = {
            "embedding": (width, architecture.n_embeddings),
            "place": (width, 1, window),
            "query": (width, width),
            # From a position's own input, what it attended to, and a constant.
            "output": (len(class_shares), 2 * width + 1),
        }
        n_weights = sum(map(math.prod, self._shapes.values()))
        self.weights = (
            np.random.default_rng(seed).normal(0, 0.3, n_weights).astype(np.float32)
        )
        # Before training, the model is the unigram model of the counts.
        output = self._layers(self.weights).output
        output[:, :-1], output[:, -1] = 0, np.log(class_shares)

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """The windows of the documents between ``offsets``. End ids stand before each of them."""
        window = self.architecture.window
        stride = self.architecture.stride
        sizes = np.diff(offsets)
        lead = window - stride + 1
        n_windows = -(-sizes // stride)
        origins = sizes_to_offsets(lead + n_windows * stride)
        padded = np.full(origins[-1], self.end_id, ids.dtype)
        for origin, start, size in zip(origins + lead, offsets, sizes):
            padded[origin : origin + size] = ids[start : start + size]
        owners = np.repeat(np.arange(len(sizes)), n_windows)
        skipped = concat_aranges(n_windows) * stride
        is_real = np.arange(stride) < (sizes[owners] - skipped)[:, None]
        rows = sliding_window_view(padded, window + 1)[origins[owners] + skipped]
        return Windows(rows, is_real, owners)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log10 probability of each document, summed over all its tokens."""
        windows = self.windows(ids, offsets)
        sums = np.empty(len(windows.owners))
        for first in range(0, len(sums), _WINDOWS_PER_BATCH):
            batch = slice(first, first + _WINDOWS_PER_BATCH)
            logs = self.token_logs(windows.ids[batch])
            sums[batch] = np.einsum("ws,ws->w", logs, windows.is_real[batch])
        return np.bincount(windows.owners, sums) / math.log(10)

    def token_logs(self, ids: np.ndarray) -> np.ndarray:
        """The natural log probability of each target of a batch of windows."""
        step = self._forward(self._layers(self.weights), ids)
        of_class = np.log(step.odds.take(step.picks) / step.odds.sum(axis=0))
        return of_class.reshape(len(ids), -1) + self._log_in_class.take(step.targets)

    def trained(
        self, weights: np.ndarray, windows: Windows, rate: float, seed: int
    ) -> np.ndarray:
        """``weights`` after one pass of Adam over all ``windows``, at a rate that falls to zero."""
        weights, mean, square = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        order = np.random.default_rng(seed).permutation(len(windows.owners))
        batches = np.array_split(order, -(-len(order) // _WINDOWS_PER_BATCH))
        for done, batch in enumerate(batches):
            gradient = self.gradient(
                weights, windows.ids[batch], windows.is_real[batch]
            )
            mean += (1 - _BETA1) * (gradient - mean)
            square += (1 - _BETA2) * (gradient * gradient - square)
            unbiased = math.sqrt(1 - _BETA2 ** (done + 1)) / (1 - _BETA1 ** (done + 1))
            step = rate * (1 - done / len(batches)) * unbiased
            weights -= step * mean / (np.sqrt(square) + _EPSILON)
        return weights

    def gradient(
        self, weights: np.ndarray, ids: np.ndarray, is_real: np.ndarray
    ) -> np.ndarray:
        """The gradient of the real targets' negative log probability, per position of the batch."""
        layers = self._layers(weights)
        gradient = np.empty_like(weights)
        step = self._forward(layers, ids)
        of = self._layers(gradient)
        width = self.architecture.width
        stride = self.architecture.stride

        worth = is_real.ravel().astype(weights.dtype) / is_real.size
        d_logits = step.odds
        d_logits *= worth / step.odds.sum(axis=0)
        d_logits.ravel()[step.picks] -= worth
        of.output[:] = d_logits @ step.hidden.T
        d_own, d_attended = np.split(layers.output[:, :-1].T @ d_logits, 2)
        own, attended = np.split(step.hidden[:-1], 2)

        d_attended /= step.totals
        d_scores = _matmul_per_window(step.inputs.transpose(2, 1, 0), d_attended)
        d_scores -= (d_attended * attended).sum(axis=0)
        d_scores *= step.attention
        d_queries = _matmul_per_window(step.inputs, d_scores)
        of.query[:] = d_queries @ own.T
        d_own += layers.query.T @ d_queries

        def to_inputs(amounts: np.ndarray, shares: np.ndarray) -> np.ndarray:
            amounts, shares = (
                one.reshape(len(one), -1, stride) for one in (amounts, shares)
            )
            return _matmul_per_window(amounts, shares.transpose(2, 1, 0))

        d_inputs = to_inputs(d_attended, step.attention) + to_inputs(
            step.queries, d_scores
        )
        by_window = d_inputs.reshape(step.inputs.shape)
        by_window[..., -stride:] += d_own.reshape(width, -1, stride)
        of.place[:] = np.ones((1, len(ids)), weights.dtype) @ by_window
        for sums, values in zip(of.embedding, d_inputs):
            sums[:] = np.bincount(step.rows.ravel(), values, len(sums))
        return gradient

    def _forward(self, layers: SimpleNamespace, ids: np.ndarray) -> SimpleNamespace:
        """All activations of a batch, with a column per target so that NumPy's loops are long."""
        width = self.architecture.width
        stride = self.architecture.stride
        step = SimpleNamespace(targets=ids[:, -stride:])
        n_targets = len(ids) * stride
        step.rows = self._embedding_rows.take(ids[:, :-1])
        step.inputs = layers.embedding.take(step.rows, axis=1)
        step.inputs += layers.place
        step.hidden = np.ones((2 * width + 1, n_targets), step.inputs.dtype)
        step.hidden[:width] = step.inputs[..., -stride:].reshape(width, n_targets)
        step.queries = layers.query @ step.hidden[:width]

        step.attention = _exp(
            _matmul_per_window(step.inputs.transpose(2, 1, 0), step.queries)
        )
        step.attention *= self._causal_mask[:, :n_targets]
        step.totals = step.attention.sum(axis=0)
        step.hidden[width:-1] = (
            _matmul_per_window(step.inputs, step.attention) / step.totals
        )

        step.odds = _exp(layers.output @ step.hidden)
        step.picks = self._classes.take(step.targets).ravel() * n_targets + np.arange(
            n_targets
        )
        return step

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        """Named views of the one vector that holds all weights."""
        layers, start = SimpleNamespace(), 0
        for name, shape in self._shapes.items():
            setattr(
                layers, name, weights[start : start + math.prod(shape)].reshape(shape)
            )
            start += math.prod(shape)
        return layers


def _matmul_per_window(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A matrix product for each window, which is the middle axis; the results side by side."""
    n_rows, n_windows, n_inner = left.shape
    right = right.reshape(n_inner, n_windows, -1)
    products = np.empty((n_rows, n_windows, right.shape[2]), left.dtype)
    np.matmul(left.swapaxes(0, 1), right.swapaxes(0, 1), out=products.swapaxes(0, 1))
    return products.reshape(n_rows, -1)


def _exp(scores: np.ndarray) -> np.ndarray:
    """The exponential to within 6%, written straight into the bits of a float (Schraudolph, 1999).

    The exact one would take a third of all time. A softmax divides by its own sum, so its
    probabilities still add up to one. ``scores`` is overwritten.
    """
    scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
    scores *= 2**23 / math.log(2)
    scores += 127 * 2**23
    return scores.astype(np.int32).view(np.float32)
