"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import minhash, tables
from landloom.llm.minhash import (
    MinMaxHashing,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from landloom.llm.queries import DOCUMENT_DUPLICATES_SQL, document_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    run_sql,
    smallest_connected,
    words_of,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts: list, width: int) -> list[tuple]:
    shingle_sets = dict(enumerate(shingles(text, width) for text in texts))
    pairs = itertools.combinations(shingle_sets.items(), 2)
    roots = smallest_connected(
        shingle_sets,
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id, 1)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, width
):
    monkeypatch.setattr(minhash, "_SHINGLES_IN_MEMORY", 1500)
    monkeypatch.setattr(minhash, "_MATRIX_ENTRIES", 2000)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(width)
    template = random_text(rng, 120)
    long_text = random_text(rng, 100_000)
    unique_words = [f"w{n}" for n in range(49 + width)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "äö 😀 äö last",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[template] * 20,
    ]
    texts += [
        apply_random_edits(rng, template, rng.randint(1, 24 // width))
        for _ in range(150)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 10 // width),
        initial=random_text(rng, 120),
    )
    # The slices share 40 and 39 of the full text's 50 shingles: exactly at the Jaccard threshold and just below it.
    texts += map(" ".join, (unique_words, unique_words[:-10], unique_words[11:]))
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), MinMaxHashing(width, block_size=16)
    )
    assert_same_rows(result_df, brute_force_clusters(texts, width))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents", DOCUMENT_DUPLICATES_SQL)
    assert not all(kept for *_, kept in expected)
    assert_same_rows(document_duplicates(spark, sample_dir), expected)


def test_signatures_are_unbiased_with_lower_variance_than_standard_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHashing()
    unions = rng.integers(1 << 63, size=(3000, 4), dtype=np.uint64) << 1
    jaccard_estimates = (
        hasher.signatures(list(unions[:, :3])) == hasher.signatures(list(unions[:, 1:]))
    ).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert jaccard_estimates.var() < 0.8 * 0.25 / (2 * hasher.n_permutations)


def test_texts_without_words_have_no_shingles():
    hasher = MinMaxHashing()
    shingle_sets = hasher.shingle_sets(pa.array([None, "", " "]))
    assert (
        list(map(len, shingle_sets)) == [0, 0, 0]
        and not hasher.signatures(shingle_sets).any()
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(1), 50)
    other_text = random_text(random.Random(2), 50)
    expected = [
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs_df = make_documents(
        spark, [*expected, (2, text.upper()), (2, text), (3, other_text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df, make_documents(spark, expected))
