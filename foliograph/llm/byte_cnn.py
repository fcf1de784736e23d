"""A small byte-level convolutional network for text classification.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling and a
hidden layer. The hidden activations are averaged over all chunks, and a logistic unit outputs the probability.
Pooling per chunk lets the network detect features missing from a passage, such as the variety of ordinary prose,
and averaging prevents a single outlier passage from dominating the score of a long document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
CHUNK_STEP = 120
FILTER_BYTES = 6
FILTER_STEP = 2

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 64
# Byte indices of each convolution window within a chunk.
_WINDOWS = np.arange(0, CHUNK_BYTES - FILTER_BYTES + 1, FILTER_STEP)[
    :, None
] + np.arange(FILTER_BYTES)


def chunk_starts(n_bytes: int) -> np.ndarray:
    """Return the chunk start offsets. There is at least one chunk, and the last ends at the end of the text."""
    last_start = max(n_bytes - CHUNK_BYTES, 0)
    return np.minimum(np.arange(0, last_start + CHUNK_STEP, CHUNK_STEP), last_start)


def extract_chunks(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Return a byte matrix with one chunk per start offset."""
    return np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)[
        starts[:, None] + np.arange(CHUNK_BYTES)
    ]


class ByteCnn(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        rng: np.random.Generator,
        n_dims: int = 8,
        n_filters: int = 32,
        n_hidden: int = 32,
    ) -> ByteCnn:
        """Initialize random weights with a zeroed output layer, so that every text initially scores 0.5."""

        def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
            return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

        weights = [
            rng.normal(0, 0.5, (256, n_dims)),
            init_layer(FILTER_BYTES * n_dims, n_filters),
        ]
        weights += [
            init_layer(n_filters, n_hidden),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        ]
        return cls(*(values.astype(np.float32) for values in weights))

    def probability(self, text: bytes) -> float:
        """Predict the probability of label 1 from the full text."""
        starts = chunk_starts(len(text))
        logit_sum = 0.0
        for batch_start in range(0, len(starts), _CHUNK_BATCH_SIZE):
            feature_maps = self._responses(
                extract_chunks(
                    text, starts[batch_start : batch_start + _CHUNK_BATCH_SIZE]
                )
            )
            logit_sum += float(
                (self._activations(feature_maps.max(axis=0)) @ self.output).sum()
            )
        return float(_sigmoid(logit_sum / len(starts) + float(self.output_bias[0])))

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean log loss for `chunks` with axes (document, chunk, byte)."""
        n_docs, n_chunks, _ = chunks.shape
        n_dims = self.embedding.shape[1]
        n_filters = self.filters.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(n_docs, n_chunks).mean(
            axis=1
        ) + self.output_bias

        d_chunk = np.repeat((_sigmoid(logits) - labels) / len(chunks), n_chunks).astype(
            np.float32
        )
        d_hidden = np.outer(d_chunk, self.output) * (activations > 0)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling backpropagates only through the argmax window of each chunk and filter.
        argmax_bytes = chunks[
            np.arange(len(chunks))[:, None, None], _WINDOWS[feature_maps.argmax(axis=0)]
        ]
        inputs = self.embedding.take(argmax_bytes, axis=0).reshape(
            len(chunks), n_filters, -1
        )
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, n_dims)
        embedding_idx = argmax_bytes.ravel().astype(np.intp)
        return ByteCnn(
            np.stack(
                [np.bincount(embedding_idx, d_dim, 256) for d_dim in d_inputs.T], axis=1
            ),
            np.einsum("cfi,cf->if", inputs, d_pooled),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_chunk @ activations,
            d_chunk.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with axes (window, chunk, filter)."""
        inputs = self.embedding.take(chunks[:, _WINDOWS].transpose(1, 0, 2), axis=0)
        return (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
            len(_WINDOWS), len(chunks), -1
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit(
    chunks: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int,
    batch_shape: tuple[int, int] = (64, 4),
    learning_rate: float = 0.01,
) -> ByteCnn:
    """Train with Adam on a (document, chunk, byte) array. `batch_shape` is (documents, chunks per document)."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.initial(rng)
    n_positive = labels.sum()
    model.output_bias[0] = np.log((n_positive + 1) / (len(labels) - n_positive + 1))
    if n_positive in (0, len(labels)):
        return model
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        doc_idx = rng.integers(len(labels), size=batch_shape[0])
        grads = model.gradient(
            chunks[doc_idx[:, None], rng.integers(chunks.shape[1], size=batch_shape)],
            labels[doc_idx],
        )
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
