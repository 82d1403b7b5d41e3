"""Test encoding against the reference tokenizer, lower bounds against exhaustive search, and packing by round trip."""

import itertools
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    sequence_count_and_lower_bound,
    best_dual_feasible_weights,
)
from landloom.llm.queries import VOCABULARY, pack_documents
from landloom.llm.tokens import TextEncoder, tokenize_pieces, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    read_sample_rows,
)

FRAGMENTS = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", " ", " ", "　", "\x7f", "\0"]
FRAGMENTS += ["the", "é", "€", "あ", "😀", "'s", "'", "42", ".", "<|endoftext|>"]


@cache
def both_encoders(name: str) -> tuple[Tokenizer, TextEncoder]:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, TextEncoder(Path(vocabulary_file(name)).read_text())


def reference_token_ids(text: str | None, name: str = VOCABULARY) -> list[int]:
    return both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        candidates = (
            (*loads[:i], sum(loads[i : i + 1]) + length, *loads[i + 1 :])
            for loads in states
            for i in range(9)
        )
        states = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, states))


def count_sequences(pieces, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    token_ids, offsets = both_encoders(name)[1].encode(
        [text.encode() for text in texts]
    )
    assert [token_ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_optimum_lies_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    weights = best_dual_feasible_weights(np.bincount(lengths, minlength=capacity + 1))
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert (loads <= capacity).all()
    assert (
        weights[lengths].sum() / weights[-1]
        <= optimal_sequence_count(case[1], capacity)
        <= len(loads)
    )


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    weights = best_dual_feasible_weights(np.bincount([35] * 30, minlength=101))
    assert 30 * weights[35] / weights[-1] == 15


def test_best_fit_selects_fullest_sequence_that_fits():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


@pytest.mark.usefixtures("many_partitions")
def test_repacking_across_small_partitions_closes_most_of_optimality_gap(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 100), "k", "") for _ in range(3000)]
    pieces_df = make_df(spark, "length long, key string, offset string", rows)
    baseline_count, lower_bound = sequence_count_and_lower_bound(
        pack_pieces(pieces_df, 100, partition_size=60, min_saving=1), 100
    )
    packed_rows = pack_pieces(
        pieces_df, 100, partition_size=60, min_saving=0.005
    ).collect()
    assert len(packed_rows) == 3000 and {piece.key for piece in packed_rows} == {"k"}
    assert (
        0
        <= count_sequences(packed_rows, 100) - lower_bound
        < (baseline_count - lower_bound) / 2
    )


def test_packing_preserves_all_tokens_of_edge_case_and_long_documents(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a" + " a" * 14,
                "a" + " a" * 15,
                random_text(random.Random(3), 9000),
            ]
        )
    ]
    rows += [(None, "no id"), rows[3]]
    packed_df = pack_pieces(
        tokenize_pieces(
            make_documents(spark, rows), vocabulary_file(VOCABULARY), 16, 2
        ),
        16,
    )
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4").tolist()
        for s in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert count_sequences(pieces, 16) == len(sequences)

    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 2]
        boundaries = sorted({0, *range(len(token_ids), 0, -16)})
        expected += [
            (doc_id, n, a, token_ids[a:b])
            for n, (a, b) in enumerate(itertools.pairwise(boundaries))
        ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_data_packs_close_to_lower_bound(spark, sample_dir):
    packed_df = pack_documents(spark, sample_dir)
    token_ids = {
        row["doc_id"]: np.array([*reference_token_ids(row["text"]), 2], "<u4")
        for row in read_sample_rows(sample_dir, "documents")
    }
    pieces = packed_df.collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    n_sequences, lower_bound = sequence_count_and_lower_bound(packed_df, 1024)
    assert (
        lower_bound <= count_sequences(pieces, 1024) == n_sequences <= lower_bound + 2
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(make_df(spark, "length long", [(length,), (5,)]), 10)
