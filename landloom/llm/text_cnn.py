"""A small convolutional text classifier over hashed word embeddings, trained in NumPy.

A word's vector is the mean of four embedding rows: two indexed by a hash of the word and two by a hash of its
prefix. The prefix rows generalize to unseen inflections of a known word, and using four rows keeps a single hash
collision from conflating two words. Convolution filters of several widths are applied to the vectors, followed by
global max pooling and a logistic output layer.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from landloom.llm.words import (
    WHITE_SPACE,
    Words,
    mix64,
    build_translation_table,
    to_utf8_bytes,
)

_SPELLING = build_translation_table(
    WHITE_SPACE + string.punctuation.encode(), lower_case=True
)
_ROWS_PER_WORD = 4
_PADDING_ROW = 0
_WINDOWS_AT_ONCE = 1 << 13

Texts = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Architecture:
    """Model and training hyperparameters. The default embedding table takes 16 MB."""

    table_bits: int = 19
    n_dimensions: int = 8
    stem_bytes: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    n_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.3
    # Smoothing pseudo-count: each embedding row is initialized as if it also occurred in this many average texts.
    prior_texts: float = 20.0
    seed: int = 0

    def table_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of all words and the start offset of each text.

        Each text is followed by padding, so that even an empty text has a window and no window spans two texts.
        """
        words = Words.split(to_utf8_bytes(texts), _SPELLING)
        padding = max(self.widths) * np.arange(len(texts) + 1)
        positions = np.arange(len(words.starts)) + padding[:-1].repeat(words.counts)
        hashes = np.full((len(positions) + padding[-1], 2), _PADDING_ROW, np.uint64)
        for column, hash_values in zip(
            hashes.T, (words.hashes(), mix64(words.beginnings(self.stem_bytes)))
        ):
            row_pairs = np.maximum(
                hash_values.view(np.uint32) >> (32 - self.table_bits), _PADDING_ROW + 1
            )
            column[positions] = row_pairs.view(np.uint64)
        return hashes.view(np.uint32), (words.bounds + padding)[:-1]


@dataclass
class TextCnn:
    """A text CNN. ``filters`` has one row per filter, zero-padded on the right to the widest window."""

    architecture: Architecture
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text, treating null as empty."""
        rows, starts = self.architecture.table_rows(texts)
        pooled = np.full((len(starts), len(self.filters)), -np.inf, np.float32)
        for offset in range(0, len(rows), _WINDOWS_AT_ONCE):
            end = offset + _WINDOWS_AT_ONCE
            responses = (
                self.filters
                @ self._windows(rows[offset : end + self._width])[:_WINDOWS_AT_ONCE].T
            )
            text_slice = slice(
                starts.searchsorted(offset, "right") - 1, starts.searchsorted(end)
            )
            max_responses = np.maximum.reduceat(
                responses, np.maximum(starts[text_slice] - offset, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], max_responses.T)
        return self._probabilities(self._activations(pooled))

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients of :attr:`dense_parameters`, the embedding row indices and the gradients of those rows.
        Because of max pooling, only the window with a filter's largest response in a text contributes to the loss.
        """
        rows, starts = self.architecture.table_rows(texts)
        windows = self._windows(rows)
        responses = np.split(self.filters @ windows.T, starts[1:], axis=1)
        max_indices = starts[:, None] + np.array(
            [response.argmax(axis=1) for response in responses]
        )
        activations = self._activations(
            (windows[max_indices] * self.filters).sum(axis=2)
        )

        logit_grads = (self._probabilities(activations) - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.weights * (activations > 0)
        filter_grads = (pooled_grads[:, :, None] * windows[max_indices]).sum(
            axis=0
        ) * _filter_masks(self.architecture)
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]
        word_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            -1, 1, self.architecture.n_dimensions
        )
        word_indices = (max_indices[:, :, None] + np.arange(self._width)).ravel()
        return (
            dense_grads,
            rows.take(word_indices, axis=0, mode="clip"),
            word_grads / _ROWS_PER_WORD,
        )

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        """All parameters except the embeddings."""
        return [self.filters, self.filter_bias, self.weights, self.bias]

    @property
    def _width(self) -> int:
        return max(self.architecture.widths)

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Build a sliding window of concatenated word vectors per position; windows starting in padding are zero."""
        vectors = np.zeros(
            (len(rows) + self._width, self.architecture.n_dimensions),
            self.embeddings.dtype,
        )
        for column in rows.T:
            vectors[: len(rows)] += self.embeddings.take(column, axis=0)
        vectors /= _ROWS_PER_WORD
        sliding_view = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self.filters.shape[1]
        )
        windows = sliding_view[:: vectors.shape[1]][: len(rows)].copy()
        windows[rows[:, 0] == _PADDING_ROW] = 0
        return windows

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _probabilities(self, activations: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, -(activations.astype(np.float64) @ self.weights + self.bias)
            )
        )


def train_cnn(
    texts: Texts, labels: np.ndarray, architecture: Architecture = Architecture()
) -> TextCnn:
    """Train a model on texts labelled 0 or 1, using Adam for the dense parameters and SGD for the embeddings.

    Batches are class-balanced. If either class has no examples, training is skipped and the model scores every
    text 0.5.
    """
    rng = np.random.default_rng(architecture.seed)
    model = _init_model(architecture, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:], model.bias[:] = 0, 0
        return model
    _init_embeddings(model, texts, class_indices, rng)

    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.dense_parameters] for _ in range(2)
    )
    for step in range(1, architecture.n_steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, architecture.batch_size // 2)
                for indices in class_indices
            ]
        )
        dense_grads, rows, row_grads = model.gradients(
            _take_texts(texts, batch), labels[batch]
        )
        decay = 1 - (step - 1) / architecture.n_steps
        step_size = (
            architecture.learning_rate
            * decay
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            model.dense_parameters, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        np.subtract.at(
            model.embeddings,
            rows,
            (architecture.embedding_rate * decay * row_grads).astype(np.float32),
        )
        model.embeddings[_PADDING_ROW] = 0
    return model


def _take_texts(texts: Texts, indices: np.ndarray) -> pa.Array:
    """Select texts by index. They are hashed on demand, as their embedding indices use more memory than the text."""
    return pa.array([texts[index] for index in indices], texts.type)


def _filter_masks(architecture: Architecture) -> np.ndarray:
    """Return a mask per filter marking the entries of the widest window that it covers."""
    n_entries = (
        np.repeat(architecture.widths, architecture.filters_per_width)
        * architecture.n_dimensions
    )
    return np.arange(n_entries.max()) < n_entries[:, None]


def _init_model(architecture: Architecture, rng: np.random.Generator) -> TextCnn:
    """Initialize a model in which each filter is a noisy average of the first dimension over its window."""
    masks = _filter_masks(architecture)
    filters = rng.normal(0, 0.1, masks.shape)
    filters[:, :: architecture.n_dimensions] += architecture.n_dimensions / masks.sum(
        axis=1, keepdims=True
    )
    parameters = (
        np.zeros((1 << architecture.table_bits, architecture.n_dimensions), np.float32),
        filters * masks,
        np.zeros(len(masks)),
        np.full(len(masks), 2 / len(masks)),
        np.array([-2.0]),
    )
    return TextCnn(
        architecture, *(param.astype(np.float32, copy=False) for param in parameters)
    )


def _init_embeddings(
    model: TextCnn,
    texts: Texts,
    class_indices: list[np.ndarray],
    rng: np.random.Generator,
) -> None:
    """Initialize the first dimension of each embedding row to its smoothed log-odds ratio for label 1.

    Max pooling propagates gradients to only a few words per text, and this initialization makes those the
    discriminative ones. Each row's document frequency is reduced by one per class, so that the model cannot memorize
    a text by its rare words. Frequent rows also get noise in the other dimensions, so filters can distinguish them.
    """
    prior = model.architecture.prior_texts
    doc_freqs = np.zeros((2, len(model.embeddings)), np.float32)
    for counts, indices in zip(doc_freqs, class_indices):
        for batch in np.array_split(
            indices, math.ceil(len(indices) / model.architecture.batch_size)
        ):
            rows, starts = model.architecture.table_rows(_take_texts(texts, batch))
            for text_rows in np.split(rows, starts[1:]):
                counts[text_rows] += 1
    doc_freqs[:, _PADDING_ROW] = 0
    class_fractions = np.array(
        [[len(indices) / len(texts)] for indices in class_indices], np.float32
    )
    log_negative, log_positive = np.log1p(
        np.maximum(doc_freqs - 1, 0) / (prior * class_fractions)
    )
    frequent_rows = np.flatnonzero(doc_freqs.sum(axis=0) > prior)
    model.embeddings[frequent_rows] = rng.normal(
        0, 0.3, (len(frequent_rows), model.embeddings.shape[1])
    )
    model.embeddings[:, 0] = log_positive - log_negative
