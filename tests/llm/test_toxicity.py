"""Tests for the text CNN's gradients and held-out accuracy, and for per-language thresholds.

The toxic words are made up for the tests.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import text_cnn, toxicity
from landloom.llm.queries import document_toxicity
from landloom.llm.text_cnn import Architecture, TextCnn, train_cnn
from landloom.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_classifier,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def random_text_with_phrase(rng: random.Random, phrase: str) -> str:
    return f"{random_text(rng, rng.randint(0, 20))} {phrase} {random_text(rng, rng.randint(0, 20))}"


def test_gradients_match_finite_differences():
    texts = pa.array(["one two three four", "two five", "six one seven"])
    labels = np.array([1, 0, 1])
    architecture = Architecture(
        table_bits=8, n_dimensions=2, filters_per_width=1, n_steps=0
    )
    rng = np.random.default_rng(0)
    initial_model = train_cnn(texts, labels, architecture)
    model = TextCnn(
        architecture,
        rng.normal(1, 1, (256, 2)),
        *(param.astype(float) for param in initial_model.dense_parameters),
    )
    dense_grads, row_indices, row_grads = model.gradients(texts, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def loss() -> float:
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    for param, gradient in zip(
        [model.embeddings, *model.dense_parameters], [embedding_grads, *dense_grads]
    ):
        base_loss, step = loss(), 1e-3 * np.sign(gradient)
        param += step
        assert loss() - base_loss == pytest.approx((gradient * step).sum(), rel=0.02)
        param -= step


def test_wider_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    texts = pa.array(
        [
            random_text_with_phrase(rng, "zorp blix" if label else "blix zorp")
            for label in labels
        ]
    )
    model = train_cnn(texts[:1000], labels[:1000])
    assert ((model.score(texts[1000:]) > 0.5) == labels[1000:]).mean() > 0.9


def test_scores_are_independent_of_batching_and_chunk_size(monkeypatch):
    rng, labels = random.Random(2), np.arange(200) % 2
    texts = [
        random_text_with_phrase(rng, "zorp" * label) for label in labels
    ] + EDGE_CASE_TEXTS
    model = train_cnn(pa.array(texts[:200]), labels)
    unbatched_scores = [model.score(pa.array([text], pa.string()))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert model.score(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_drops_toxic_documents_and_keeps_edge_cases(spark):
    rng = random.Random(3)
    clean = [(n, random_text(rng, 25)) for n in range(200)] + [
        (300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    clean += [clean[0], (None, "no id"), (400, random_text(rng, 100_000))]
    toxic = [(500 + n, random_text_with_phrase(rng, "zorpish")) for n in range(40)] + [
        (600, random_text(rng, 100_000) + " ZORPISH!", "de")
    ]
    labels = [
        *((n, 0) for n in range(150)),
        *((500 + n, 1) for n in range(30)),
        (500, 0),
        (160, None),
        (None, 1),
    ]
    assert_same_rows(
        drop_toxic(
            make_documents(spark, clean + toxic), make_df(spark, LABEL_SCHEMA, labels)
        ),
        make_documents(spark, clean),
    )


def test_thresholds_are_calibrated_per_language(spark):
    cases = [
        ("de", 0.305, 1, 30),
        ("de", 0.1, 0, 30),
        (None, 0.855, 0, 30),
        (None, 1.0, 1, 30),
        ("fr", 0.305, 1, 1),
    ]
    rows = list(enumerate(case[:3] for case in cases for _ in range(case[3])))
    scores = make_df(
        spark,
        "doc_id long, lang string, score double",
        [(doc_id, lang, score) for doc_id, (lang, score, _) in rows],
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, toxic) for doc_id, (*_, toxic) in rows]
    )
    assert dict(calibrate_thresholds(scores, labels).collect()) == {
        "de": 0.3,
        None: 0.86,
        "fr": 0.7,
    }


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train_cnn", lambda texts, labels, _: labels.tolist())
    docs = make_documents(
        spark,
        [
            (n, text)
            for n in range(100)
            for text in ("ten bytes.", "ten bytes.", "", None)
        ],
    )
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    assert sorted(train_classifier(docs, labels, max_clean=3, max_toxic=2)) == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert len(train_classifier(docs, labels, max_sample_bytes=79)) == 7


def test_no_documents_are_rejected_without_labels(spark):
    classified = classify_toxicity(
        make_documents(spark, [(1, "text"), (2, None)]),
        make_df(spark, LABEL_SCHEMA, []),
    )
    assert sorted(classified.collect()) == [
        (1, "en", 0.5, 0.7, False),
        (2, "en", 0.5, 0.7, False),
    ]


def test_classifies_held_out_sample_documents(spark, larger_sample_dir):
    predictions = {
        row.doc_id: row for row in document_toxicity(spark, larger_sample_dir).collect()
    }
    assert len(predictions) == len(read_sample_rows(larger_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in read_sample_rows(larger_sample_dir, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    false_positive_rate, recall = (
        np.mean([predictions[x["doc_id"]].predicted for x in labels if x["toxic"] == y])
        for y in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall > 0.8
