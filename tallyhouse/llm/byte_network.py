"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into chunks that overlap by the filter width minus one, so every convolution window is fully
contained in a chunk. Filter activations are max-pooled per chunk and fed to a hidden layer. The hidden activations
are averaged over the text, weighted by chunk length, and mapped to a single probability.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, spread

FILTER_BYTES = 5
STRIDE = 128
CHUNK_BYTES = STRIDE + FILTER_BYTES - 1

# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_FILTERS, _HIDDEN = 32, 16
# Sized so that a batch's activations fit in one CPU core's cache.
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 64, 3
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02
_MOMENTUM_DECAY, _SCALE_DECAY = 0.9, 0.99


class Chunks(NamedTuple):
    """Text chunks stored as rows of bytes in text order, with the number of chunks per text (at least one)."""

    rows: np.ndarray
    counts: np.ndarray


class ByteCNN(NamedTuple):
    """Model weights. ``filters[k, b]`` is the contribution to each filter of byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    features: np.ndarray
    hidden: np.ndarray
    shares: np.ndarray
    means: np.ndarray
    probabilities: np.ndarray


def chunk_texts(texts: list[bytes]) -> Chunks:
    """Split each text into overlapping chunks without truncation, padding the last chunk."""
    counts = np.array([max(1, -(-len(text) // STRIDE)) for text in texts])
    sizes = counts * STRIDE + FILTER_BYTES - 1
    padded = b"".join(
        text.ljust(size, bytes([_PADDING_BYTE]))
        for text, size in zip(texts, sizes.tolist())
    )
    starts = (
        np.repeat(lengths_to_offsets(sizes)[:-1], counts)
        + spread(np.zeros_like(counts), counts) * STRIDE
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(padded, np.uint8), CHUNK_BYTES
    )
    return Chunks(windows[starts], counts)


def probabilities(model: ByteCNN, chunks: Chunks) -> np.ndarray:
    """Predict the probability of label 1 for each text."""
    pooled = [
        _convolve(model, rows).max(axis=0) for rows in _split_into_batches(chunks.rows)
    ]
    return _forward_head(model, np.concatenate(pooled), chunks).probabilities


def compute_gradients(model: ByteCNN, chunks: Chunks, labels: np.ndarray) -> ByteCNN:
    """Compute gradients of the mean cross-entropy. Each filter's gradient flows through its argmax window per chunk."""
    activations = (_convolve(model, rows) for rows in _split_into_batches(chunks.rows))
    pooled, argmax = map(
        np.concatenate,
        zip(*((batch.max(axis=0), batch.argmax(axis=0)) for batch in activations)),
    )
    forward = _forward_head(model, pooled, chunks)

    grad_logits = (forward.probabilities - labels) / len(labels)
    grad_hidden = np.outer(
        np.repeat(grad_logits, chunks.counts) * forward.shares, model.output
    ) * (forward.hidden > 0)
    grad_pooled = grad_hidden @ model.hidden[:_FILTERS].T
    grad_filters = np.empty_like(model.filters)
    for k in range(FILTER_BYTES):
        bins = np.take_along_axis(chunks.rows, argmax + k, axis=1).astype(
            np.int64
        ) * _FILTERS + np.arange(_FILTERS)
        grad_filters[k] = np.bincount(
            bins.ravel(), grad_pooled.ravel(), 256 * _FILTERS
        ).reshape(256, _FILTERS)
    grad_layers = (
        forward.features.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ forward.means,
    )
    return ByteCNN(grad_filters, *grad_layers, grad_logits.sum(keepdims=True))


def train(examples: Chunks, labels: np.ndarray, steps: int, seed: int = 0) -> ByteCNN:
    """Train with AdamW on mini-batches of random chunks from random texts. With no examples, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    model = ByteCNN(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, 256, _FILTERS)).astype(np.float32),
        hidden=rng.normal(0, _FILTERS**-0.5, (_FILTERS + 1, _HIDDEN)),
        hidden_bias=np.full(_HIDDEN, 0.5),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return model

    offsets = lengths_to_offsets(examples.counts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_text_ids = np.repeat(text_ids, _CHUNKS_PER_TEXT)
        rows = examples.rows[
            offsets[chunk_text_ids] + rng.integers(examples.counts[chunk_text_ids])
        ]
        grads = compute_gradients(
            model,
            Chunks(rows, np.full(len(text_ids), _CHUNKS_PER_TEXT)),
            labels[text_ids],
        )

        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM_DECAY) * (grad - first_moment)
            second_moment += (1 - _SCALE_DECAY) * (grad**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
            weights -= learning_rate * (
                first_moment / (1 - _MOMENTUM_DECAY**step) / grad_rms
                + _WEIGHT_DECAY * weights
            )
    return model


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(rows), _CHUNKS_PER_BATCH)
    ]


def _convolve(model: ByteCNN, rows: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, chunk, filter). Bytes are one-hot, so multiplication is a table lookup."""
    by_position = np.ascontiguousarray(rows.T, np.intp)
    activations = model.filters[0].take(by_position[:STRIDE], axis=0)
    for k in range(1, FILTER_BYTES):
        activations += model.filters[k].take(by_position[k : k + STRIDE], axis=0)
    return activations


def _forward_head(model: ByteCNN, pooled: np.ndarray, chunks: Chunks) -> _ForwardPass:
    offsets = lengths_to_offsets(chunks.counts)[:-1]
    # Short chunks activate few filters regardless of content, so pass the fill ratio to the hidden layer as a feature.
    fill_ratio = (
        np.maximum(
            np.count_nonzero(chunks.rows[:, :STRIDE] != _PADDING_BYTE, axis=1), 1
        )
        / STRIDE
    )
    features = np.column_stack([pooled, fill_ratio])
    hidden = np.maximum(features @ model.hidden + model.hidden_bias, 0)
    chunk_weights = fill_ratio / np.repeat(
        np.add.reduceat(fill_ratio, offsets), chunks.counts
    )
    hidden_means = np.add.reduceat(hidden * chunk_weights[:, None], offsets)
    logits = hidden_means @ model.output + model.output_bias
    return _ForwardPass(
        features, hidden, chunk_weights, hidden_means, np.exp(-np.logaddexp(0, -logits))
    )
