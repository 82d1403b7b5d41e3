"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from landloom.llm.embedding_dedup import (
    CollisionCountingLSH,
    find_near_duplicate_vectors,
)
from landloom.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_df,
    run_sql,
    smallest_connected,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)


@pytest.mark.usefixtures("many_partitions")
def test_counts_each_pair_once_in_split_and_unsplit_label_groups(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 16))[
        np.minimum(rng.integers(90, size=900), 59)
    ]
    vectors = (
        centroids + rng.standard_normal((900, 16)) * rng.choice([0, 0.1, 0.3], (900, 1))
    ).astype(np.float32)
    labels = (rng.random(900) < 0.15).astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = smallest_connected(range(900), np.argwhere(adjacency).tolist())

    embeddings_df = make_df(
        spark, SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, CollisionCountingLSH(recall=1 - 1e-7, block_size=24)
    )
    assert_same_rows(
        result_df,
        [
            (n, int(adjacency[n].sum()) - 1, root, root == n)
            for n, root in roots.items()
        ],
    )


def test_lsh_meets_target_recall_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(1)
    lsh = CollisionCountingLSH(recall=0.98)
    left = normalize_vectors(rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * normalize_vectors(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    is_candidate = lsh.collisions(left, right) >= lsh.least_collisions
    shares_bucket = np.any(
        [
            lsh.cells(left, n, 12) == lsh.cells(right, n, 12)
            for n in range(lsh.n_divisions(12))
        ],
        0,
    )
    assert (is_candidate.diagonal() & shares_bucket).mean() >= 0.97
    assert is_candidate.mean() < 0.001


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    unmatched_rows += [(None, [1.0, 0.0], 1)]
    similar_rows = [(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (31, [1.0, -0.0], 1)]
    similar_rows += [(32, [3e38, 1.0], 1), (33, [1e-40, 0.0], 1)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, SCHEMA, unmatched_rows + similar_rows))
    )
    assert_same_rows(
        result_df,
        [(n, 0, n, True) for n, _, _ in unmatched_rows]
        + [(n, 3, 30, n == 30) for n in range(30, 34)],
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", EMBEDDING_DUPLICATES_SQL)
    assert_same_rows(embedding_duplicates(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []
