"""Tokenization of documents into pieces of token IDs that fit in a training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from landloom.batches import as_numpy
from landloom.llm.tasks import (
    Columns,
    map_partitions,
    indices_within_groups,
    release_memory,
    text_slices,
)
from landloom.llm.words import to_utf8_bytes
from landloom.sources.storage import read_bytes
from landloom.workers import cache_per_worker

_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_CALL = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents ``(doc_id, text)``, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Only the first piece of a document can be shorter than ``max_length``.

    Null or empty text yields only ``eos_id``. Special token strings in the input are encoded as ordinary text. Every
    row is tokenized, including rows with null or duplicate IDs, and empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError("a sequence holds one token or more")
    tokenizer_json = read_bytes(tokenizer_file).decode()
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json)
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in text_slices(batch, _SLICE_BYTES)
        ):
            ids, offsets = get_encoder().encode(to_utf8_bytes(batch_slice["text"]))
            release_memory()
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // max_length)
            doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_indices = indices_within_groups(n_pieces)
            ends = (
                sizes[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(ends, max_length)
            pieces = {
                "piece": piece_indices,
                "start": ends - lengths,
                "length": lengths,
            }
            yield pieces | {
                "doc_id": batch_slice["doc_id"].take(doc_indices),
                "ids": _split_at_offsets(ids, np.append(0, 4 * lengths.cumsum())),
            }

    texts_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_partitions(
        texts_df, tokenize_partition, StructType([texts_df.schema[0], *piece_fields])
    )


class TextEncoder:
    """Tokenizer wrapper that produces identical IDs but caches per-word encodings for byte-level tokenizers.

    These tokenizers always start a new token at the last whitespace before a word, so text can safely be split there.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        if not self._by_word:
            ids = pa.array(
                [self._ids(text.decode()) for text in texts], self._word_ids.type
            )
            return as_numpy(ids.values), as_numpy(ids.offsets)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        next_bytes = data[spaces + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        precedes_word = (
            (next_bytes > ord(" "))
            & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
            & ~is_boundary[spaces + 1]
        )
        is_boundary[spaces[precedes_word]] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(_split_at_offsets(data, boundaries))
        return (
            as_numpy(ids.values),
            as_numpy(ids.offsets)[boundaries.searchsorted(text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        self._words, self._word_ids = (
            dict_array.dictionary[:_WORD_CACHE_SIZE],
            word_ids[:_WORD_CACHE_SIZE],
        )
        return word_ids.take(dict_array.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in batches, then split the token IDs by word using each token's byte length."""
        strings = as_numpy(words.cast(pa.large_string())).tolist()
        batches = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [np.array(self._ids(batch), np.uint32) for batch in batches]
        )
        token_ends = self._token_bytes[ids].cumsum()
        word_ends = as_numpy(pc.binary_length(words)).cumsum()
        return pa.LargeListArray.from_arrays(
            np.append(0, token_ends.searchsorted(word_ends) + 1), ids
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


def _split_at_offsets(
    data: np.ndarray, byte_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
