"""Test the suffix array against a Python sort, and line deduplication against a brute-force search."""

import itertools
import os
import random
from collections import Counter

import pytest

from landloom.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from landloom.llm.queries import deduplicated_lines
from landloom.llm.suffix_array import SUFFIX_ORDER, build_suffix_array, with_segments
from landloom.llm.tables import stored
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    read_sample_rows,
    words_of,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def brute_force_line_dedup(texts: dict, min_lines: int, min_chars: int) -> list[tuple]:
    line_counts = Counter(
        line for text in texts.values() for line in (text or "").split("\n")
    )

    def is_eligible(run: tuple) -> bool:
        is_significant = (
            len(words_of(line)) >= 5 or len(line) * (line_counts[line] - 1) >= 200
            for line in run
        )
        return (
            len(run) >= min_lines
            or sum(map(len, run)) >= min_chars
            or any(is_significant)
        )

    def find_eligible_runs(text: str | None):
        lines = tuple(filter(words_of, (text or "").split("\n")))
        spans = itertools.combinations(range(len(lines) + 1), 2)
        return [(a, lines[a:b]) for a, b in spans if is_eligible(lines[a:b])]

    run_counts = Counter(
        run for text in texts.values() for _, run in find_eligible_runs(text)
    )
    seen = set()
    rows = []
    for doc_id, text in sorted(texts.items()):
        deleted, lines = set(), (text or "").split("\n")
        for start, run in find_eligible_runs(text):
            deleted.update(range(start, start + len(run)) if run in seen else ())
            seen.add(run)
        line_numbers = itertools.accumulate(bool(words_of(line)) for line in lines)
        deduped_text = text and "\n".join(
            line
            for line, number in zip(lines, line_numbers)
            if number - 1 not in deleted
        )
        longest_repeat = max(
            (len(run) for _, run in find_eligible_runs(text) if run_counts[run] > 1),
            default=0,
        )
        rows.append((doc_id, deduped_text, len(deleted), longest_repeat))
    return rows


@pytest.mark.usefixtures("many_partitions")
def test_suffix_array_has_correct_order_and_lcp(spark):
    rng = random.Random(0)
    shared = rng.choices([-5, 0, 7], k=21)
    segments = [rng.choices([-5, 0, 7], k=rng.randint(1, 12)) for _ in range(40)]
    segments += [
        shared,
        shared,
        shared[:16],
        shared[5:],
        [7, *shared, 0],
        [0, *shared, 7],
        [0] * 19,
        [0, 7] * 9,
    ]
    suffixes = sorted(
        (seg[i:], n // 2, n % 2 * 100 + i)
        for n, seg in enumerate(segments)
        for i in range(len(seg))
    )
    symbols_df = make_df(
        spark,
        "doc_id long, pos int, symbol long",
        [(*key, suffix[0]) for suffix, *key in suffixes],
    )

    rows = (
        build_suffix_array(with_segments(symbols_df), stored)
        .orderBy(*SUFFIX_ORDER)
        .collect()
    )
    suffix_by_position = {(doc_id, pos): suffix for suffix, doc_id, pos in suffixes}
    actual = [suffix_by_position[row.doc_id, row.pos] for row in rows]
    assert actual == [suffix for suffix, *_ in suffixes]
    assert [row.lcp for row in rows] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *actual], actual)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (4, 12)])
def test_removes_duplicates_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", "a ", "é😀", "a longer one", "middling", "", " \t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices([*lines, f"only {n}"], k=12)) for n in range(70)),
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    result_df = deduplicate_lines(
        make_documents(spark, texts.items()), min_lines, min_chars
    )
    assert_same_rows(result_df, brute_force_line_dedup(texts, min_lines, min_chars))


def test_removes_isolated_duplicate_line_unless_likely_coincidental(spark):
    # The footers are synthetic test data.
    boilerplate = {
        "Sign up for our weekly letter": 30,
        "All rights reserved.": 11,
        "Share": 41,
        " so\tit has  five words": 2,
    }
    below_threshold = {"Reply": 40, " it has four words ": 2, "Yes.": 3}
    lines = list(Counter(boilerplate | below_threshold).elements())
    docs_df = make_documents(
        spark, [(n, f"above {n}\n{line}\nbelow {n}") for n, line in enumerate(lines)]
    )
    expected = [
        (
            (n, f"above {n}\nbelow {n}", 1, 1)
            if line in boilerplate and n > lines.index(line)
            else (n, f"above {n}\n{line}\nbelow {n}", 0, int(line in boilerplate))
        )
        for n, line in enumerate(lines)
    ]
    assert_same_rows(deduplicate_lines(docs_df), expected)
    assert_same_rows(
        drop_repeated_lines(docs_df),
        make_documents(spark, [row[:2] for row in expected]),
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert_same_rows(
        deduplicated_lines(spark, sample_dir), brute_force_line_dedup(texts, 2, 200)
    )


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    unchanged_rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nb"),
        (4, None),
        (5, ""),
        (6, long_text),
        (8, "a\nz\nb"),
    ]
    docs_df = make_documents(
        spark,
        [
            *unchanged_rows,
            (2, "x\na\n\nb\n\ny"),
            (2, "x\na\n\nb\n\ny"),
            (3, "a\nb\n"),
            (7, long_text),
        ],
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df, make_documents(spark, [*unchanged_rows, (2, "x\ny"), (2, "x\ny")])
    )
