"""A small byte-level convolutional network for text classification.

    text -> overlapping chunks -> byte embeddings -> convolution -> max pooling per chunk -> hidden layer
         -> mean pooling across chunks -> probability

Chunks overlap by the filter width minus one, so every convolution window is fully contained in at least one chunk.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blocktime.llm.arrays import concat_bytes, concat_ranges, start_offsets

CHUNK_BYTES = 128
FILTER_BYTES = 8
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 32

_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PAD_BYTE = b"\xff"
_CHUNKS_PER_STEP = 3
# Small enough for the unfolded chunks to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
# Quantization step. Products of quantized weights sum without rounding error, so scores do not depend on batching.
_WEIGHT_STEP = 2.0**-8


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks, one per row, and the chunk count per text. Each text's last chunk is right-aligned."""
    content, lengths = concat_bytes(
        [text.ljust(CHUNK_BYTES, _PAD_BYTE) for text in texts]
    )
    last_start = lengths - CHUNK_BYTES
    counts = -(-last_start // _STRIDE) + 1
    offsets = np.minimum(
        concat_ranges(0, counts) * _STRIDE, np.repeat(last_start, counts)
    )
    return (
        sliding_window_view(content, CHUNK_BYTES)[
            np.repeat(start_offsets(lengths), counts) + offsets
        ],
        counts,
    )


class ByteNetwork(NamedTuple):
    """Network weights (about 20 KB). Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "ByteNetwork":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            init_weights(0.3, 256, EMBEDDING_SIZE),
            init_weights(fan_in**-0.5, fan_in, FILTERS),
            init_weights(FILTERS**-0.5, FILTERS, HIDDEN_UNITS),
            init_weights(0, HIDDEN_UNITS),
            init_weights(HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
            init_weights(0, 1),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given the output of `chunk_texts`."""
        pooled = np.empty((len(chunks), FILTERS))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._convolved(chunks[batch])[1].max(axis=0)
        return self._combined(pooled, counts)[-1]

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean log loss over a batch of texts."""
        unfolded, feature_maps = self._convolved(chunks)
        max_indices = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations, mean_pooled, probability = self._combined(pooled, counts)

        d_logit = (probability - labels) / len(labels)
        d_hidden = (
            np.repeat(d_logit / counts, counts)[:, None]
            * self.output
            * (activations > 0)
        )
        d_pooled = (d_hidden @ self.hidden.T).astype(pooled.dtype)
        # Max pooling backpropagates only through each filter's argmax position in a chunk.
        rows = np.arange(len(chunks))[:, None]
        d_filters = np.einsum("cf,cfi->if", d_pooled, unfolded[max_indices, rows])
        max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            rows, max_indices
        ]
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES)
        grad_sums = np.bincount(
            (taps * 256 + max_windows).ravel(),
            np.repeat(d_pooled, FILTER_BYTES),
            taps.size * 256,
        )
        d_embedding = grad_sums.reshape(-1, 256).T @ self.filters.T.reshape(
            -1, EMBEDDING_SIZE
        )
        d_dense = (
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            mean_pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        )
        return ByteNetwork(d_embedding, d_filters, *d_dense)

    def _convolved(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unfolded embedding windows and the feature maps, both indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        unfolded = np.ascontiguousarray(windows.swapaxes(0, 1))
        return unfolded, (
            unfolded.reshape(-1, len(self.filters)) @ self.filters
        ).reshape(_STRIDE, -1, FILTERS)

    def _combined(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        mean = np.add.reduceat(activations, start_offsets(counts)) / counts[:, None]
        return (
            activations,
            mean,
            np.exp(
                -np.logaddexp(0, -(mean * self.output).sum(axis=1) - self.output_bias)
            ),
        )


def train(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    *,
    steps: int,
    batch_size: int,
    rate: float,
    seed: int
) -> ByteNetwork:
    """Train a network with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `rate` to zero.

    Each step samples a few random chunks per text in the batch to prevent memorization. Sampling is
    class-balanced; the original class log odds are added to the output bias after training.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(rng)
    offsets = start_offsets(counts)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    prior_odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    text_weights = labels + (1 - labels) * prior_odds
    for step, batch in enumerate(
        rng.choice(
            len(labels), (steps, batch_size), p=text_weights / text_weights.sum()
        ),
        1,
    ):
        sample_counts = np.minimum(counts[batch], _CHUNKS_PER_STEP)
        chunk_indices = np.repeat(offsets[batch], sample_counts) + rng.integers(
            np.repeat(counts[batch], sample_counts)
        )
        gradients = network.gradient(
            chunks[chunk_indices], sample_counts, labels[batch]
        )
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[:] += np.log(prior_odds)
    return ByteNetwork(
        *(np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP for weights in network)
    )
