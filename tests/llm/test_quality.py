"""Test text statistics against a pure Python reference, and robust estimation on data with known outliers."""

import random
from collections import Counter

import numpy as np
import pytest

from landloom.llm.quality import evaluate_quality
from landloom.llm.queries import document_quality
from landloom.llm.robust import RobustEstimator
from landloom.llm.tables import stored
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    read_sample_rows,
    words_of,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_base_statistics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n \na\r\n \na",
        random_text(rng, 150_000),
        "x" * 600_000,
    ]
    texts += [
        "".join(
            rng.choices(["é ", "é\n", "<b> ", "\n"], [4, 1, 2, 1], k=rng.randint(1, 70))
        )
        for _ in range(200)
    ]
    rows = [
        (n, text, rng.choice(["en", None]), rng.choice(["web", None]))
        for n, text in enumerate(texts)
    ]
    rows += [rows[20], (None, random_text(rng, 30), "en", "web")]
    quality_df = evaluate_quality(make_documents(spark, rows))
    assert_same_rows(
        quality_df.select(BASE_COLUMNS), [expected_base_row(*row[:2]) for row in rows]
    )
    assert quality_df.filter(
        "kept AND base_failed OR isnull(distance) <> base_failed OR isnull(kept)"
    ).isEmpty()


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(1)

    def make_table_text() -> str:
        return random_text(rng, 80).replace(" ", " | ")

    rows = [(random_text(rng, 80), "en", "news") for _ in range(80)] + [
        (make_table_text(), "en", "news") for _ in range(15)
    ]
    rows += [(make_table_text(), "en", "tables") for _ in range(60)] + [
        (make_table_text(), "de", "news") for _ in range(60)
    ]
    rows += [(random_text(rng, 80), "en", f"blog{n}") for n in range(30)] + [
        (make_table_text(), "en", "lone")
    ]
    quality_df = evaluate_quality(
        make_documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    assert {row.doc_id for row in quality_df.filter("NOT kept").collect()} == {
        *range(80, 95),
        len(rows) - 1,
    }


def test_small_sources_fall_back_to_language_level_statistics(spark):
    rng = random.Random(3)
    # The spam is synthetic. It is the only small source in English and most of the small-source rows in German.
    spam = [
        (random_text(rng, 80).replace(" ", " ### "), lang, "spam")
        for lang in ["en", *["de"] * 5]
    ]
    clean = [(random_text(rng, 80), lang, "news") for lang in ["en", "de"] * 60] + [
        (random_text(rng, 80), "de", "blog")
    ]
    quality_df = evaluate_quality(
        make_documents(spark, [(n, *row) for n, row in enumerate(spam + clean)])
    )
    assert sorted(quality_df.select("doc_id", "kept").collect()) == [
        (n, n >= len(spam)) for n in range(len(spam + clean))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_sharded_fit_converges_to_local_estimate(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    points = rng.permutation(
        [
            *rng.multivariate_normal([1, -1], covariance, 6000),
            *rng.normal(12, 0.3, (300, 2)),
        ]
    )
    estimator = RobustEstimator(floors=(0.01, 0.01), shard_rows=500)
    rows = [(7, len(points), draw, point) for draw, point in enumerate(points.tolist())]
    features_df = make_df(
        spark, "group long, n_rows long, draw long, features array<double>", rows
    )
    (sharded_fit,), local_fit = estimator.fit(
        features_df, stored
    ).collect(), estimator.solve(points)
    assert sharded_fit.centre == pytest.approx(
        local_fit.centre, abs=0.08
    ) and sharded_fit.centre == pytest.approx([1, -1], abs=0.15)
    assert sharded_fit.precision == pytest.approx(local_fit.precision.ravel(), rel=0.1)
    assert np.linalg.inv(local_fit.precision) == pytest.approx(covariance, rel=0.2)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, larger_sample_dir
):
    quality_df = document_quality(spark, larger_sample_dir)
    docs = read_sample_rows(larger_sample_dir, "documents")
    assert_same_rows(
        quality_df.select(BASE_COLUMNS),
        [expected_base_row(doc["doc_id"], doc["text"]) for doc in docs],
    )
    kept_by_id = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        label
        for label in read_sample_rows(larger_sample_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    low_quality_pass_rate, high_quality_pass_rate = (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if label["quality"] == q]
        )
        for q in (0, 1)
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.97


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
