"""Vectorized word tokenization and hashing for batches of texts within a task."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landloom.llm.tasks import indices_within_groups

WHITE_SPACE = string.whitespace.encode()

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower_case: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Tokenized texts stored as spans of a shared buffer. Text i covers words ``bounds[i]`` to ``bounds[i + 1]``."""

    buffer: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        """Tokenize complete texts using a table from :func:`build_translation_table`."""
        buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(buffer, starts, ends - starts, np.searchsorted(starts, text_ends))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte blocks."""
        hashes = mix64(self.beginnings(8)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * (indices_within_groups(n_blocks) + 1)
        blocks = self._read(
            self.starts[word_indices] + offsets,
            np.minimum(self.lengths[word_indices] - offsets, 8),
        )
        np.add.at(hashes, word_indices, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return mix64(hashes)

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[n_bytes]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the n-gram of ``window_size`` words starting at each position, padding incomplete trailing windows."""
    ngram_hashes = hashes.copy()
    for shift in range(1, window_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes[:-shift] += hashes[shift:]
    return ngram_hashes
