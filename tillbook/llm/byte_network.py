"""A small convolutional text classifier over UTF-8 bytes.

Each text is split into overlapping chunks that cover all of it. The byte embeddings of each chunk pass through a 1D
convolution, max pooling and a hidden layer. The hidden activations are then mean- and max-pooled across chunks to
produce one probability. Mean pooling captures document-wide features, while max pooling captures strong local signals.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
FILTER_BYTES = 5
CHUNK_STRIDE = CHUNK_BYTES - 2 * (FILTER_BYTES - 1)
EMBEDDING_SIZE = 8
NUM_FILTERS = 32
HIDDEN_UNITS = 16

# This byte never occurs in valid UTF-8.
PADDING = b"\xff"

CHUNKS_PER_BATCH = 64
BATCH_SIZE_PER_CLASS = 16
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05


def cut_chunks(text: bytes) -> np.ndarray:
    """Split `text` into overlapping chunks, one per row.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    padded = text.ljust(CHUNK_BYTES, PADDING)
    last_start = len(padded) - CHUNK_BYTES
    windows = np.ndarray(
        (last_start + 1, CHUNK_BYTES), np.uint8, padded, strides=(1, 1)
    )
    return windows[
        np.minimum(np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class ByteNetwork(NamedTuple):
    """Network parameters in layer order. Methods expect texts in the format returned by `cut_chunks`."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (NUM_FILTERS, fan_in)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)) / 2,
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (positions, chunks, filters), one batch of chunks at a time."""
        embedding = self.embedding.astype(np.float32)
        filters = self.filters.T.astype(np.float32, order="C")
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            embedded = embedding.take(chunks[start : start + CHUNKS_PER_BATCH], axis=0)
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), len(filters), axis=1
            )
            yield windows[:, ::EMBEDDING_SIZE].swapaxes(0, 1) @ filters

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        """Return the maximum activation of each filter in each chunk."""
        return np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._convolve(chunks)],
            dtype=float,
        )

    def _pool_with_places(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled, max_indices = [], []
        for feature_maps in self._convolve(chunks):
            positions = np.arange(len(feature_maps), dtype=np.uint8)[:, None, None]
            pooled.append(feature_maps.max(axis=0))
            max_indices.append(((feature_maps == pooled[-1]) * positions).max(axis=0))
        return np.concatenate(pooled, dtype=float), np.concatenate(max_indices)

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations of each chunk, and the pooled features and probability of each text."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        offsets = np.cumsum(chunk_counts) - chunk_counts
        means = np.add.reduceat(activations, offsets) / chunk_counts[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(activations, offsets)])
        return (
            activations,
            text_features,
            _sigmoid(text_features @ self.output + self.output_bias),
        )

    def centred_on(self, chunks: np.ndarray) -> "ByteNetwork":
        """Return a copy with hidden pre-activations centred at zero over `chunks`, where tanh units learn fastest."""
        return self._replace(hidden_bias=-self._pool(chunks).mean(axis=0) @ self.hidden)

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        pooled = self._pool(np.concatenate(texts))
        return self._combine(pooled, np.array([len(text) for text in texts]))[2]

    def gradient(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss.

        Gradients reach the byte embeddings only through the window that max pooling selects for each filter.
        """
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
        pooled, max_indices = self._pool_with_places(chunks)
        activations, text_features, predictions = self._combine(pooled, chunk_counts)

        grad_logits = (predictions - labels) / len(texts)
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, self.output), 2)
        is_max = (activations == text_features[text_ids, HIDDEN_UNITS:]).astype(float)
        tie_counts = np.add.reduceat(is_max, np.cumsum(chunk_counts) - chunk_counts)
        grad_activations = (grad_mean / chunk_counts[:, None])[text_ids] + (
            grad_max / tie_counts
        )[text_ids] * is_max
        grad_preactivations = grad_activations * (1 - activations**2)
        grad_pooled = grad_preactivations @ self.hidden.T

        max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        taps = np.arange(NUM_FILTERS * FILTER_BYTES).reshape(NUM_FILTERS, FILTER_BYTES)
        grad_by_tap_and_byte = np.bincount(
            (taps * 256 + max_windows).ravel(),
            np.repeat(grad_pooled.ravel(), FILTER_BYTES),
            taps.size * 256,
        ).reshape(taps.size, 256)
        return ByteNetwork(
            grad_by_tap_and_byte.T @ self.filters.reshape(taps.size, EMBEDDING_SIZE),
            (grad_by_tap_and_byte @ self.embedding).reshape(self.filters.shape),
            pooled.T @ grad_preactivations,
            grad_preactivations.sum(axis=0),
            text_features.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )


def _sample_chunks(text: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly sample between two and all of a text's chunks. This augmentation reduces overfitting."""
    return rng.permutation(text)[: 1 + int(len(text) ** rng.random())]


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with AdamW on class-balanced batches, then correct the output bias for the class prior.

    If either class has no examples, only the prior is learned. It is smoothed with pseudocounts of three positives
    and one negative, so an empty training set gives a probability of 0.75.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    log_odds = np.log([(len(positives) + 3) / (len(negatives) + 1)])
    if not len(positives) or not len(negatives):
        return network._replace(output_bias=log_odds)

    network = network.centred_on(np.stack([text[len(text) // 2] for text in texts]))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, BATCH_SIZE_PER_CLASS)
                for indices in (positives, negatives)
            ]
        )
        grads = network.gradient(
            [_sample_chunks(texts[index], rng) for index in batch], labels[batch]
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
    return network._replace(output_bias=network.output_bias + log_odds)
