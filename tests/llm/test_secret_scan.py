"""Test pattern spans against Python's ``re`` module, and randomness detection on random and non-random tokens.

All keys, passwords and tokens in this file are fake test data.
"""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from landloom.llm.queries import document_secrets
from landloom.llm.secret_scan import infer_encoding, randomness_p_value, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    random_text,
    read_sample_rows,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks")

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = ["token", "PassWd", "api_key", "ſecret", "=", ": ", '"', " ", "\n", "😀"]
FRAGMENTS += ["AKIA", "EXAMPLE0", "0123456789ab", "x"]


def expected_secret_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, m, len(m[group]) >= min_len)
        for kind, pattern, group, min_len in RULES
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match, is_long_enough in matches
            if is_long_enough
        ),
        key=lambda span: span[1],
    )


def test_pattern_spans_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "😀 secret = 'abcdef' " * 20_000,
        "f" * 300_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    rows = [*enumerate(texts), (None, texts[-1]), (10, texts[10])]
    results = scan_secrets(make_documents(spark, rows)).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in results
    ]
    assert {span[0] for _, doc_spans in actual for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, expected_secret_spans(text)) for doc_id, text in rows), key=repr
    )


def test_flags_random_tokens_and_ignores_non_random_tokens(spark):
    rng = random.Random(1)
    encoders = (
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    )
    random_tokens = [
        encode(rng.randbytes(size)).decode()
        for encode in encoders
        for size in (15, 30, 90)
        for _ in range(40)
    ]
    benign_tokens = [
        random_text(rng, 8).replace(" ", sep)
        for sep in ("", "_", "/", "-")
        for _ in range(100)
    ]
    benign_tokens += [
        "AbstractSingletonProxyFactoryBean",
        "deadbeef" * 5,
        "1234567890" * 3,
        "-" * 40,
        string.ascii_letters,
    ]
    results = scan_secrets(
        make_documents(
            spark, enumerate(f"é😀 {token}." for token in random_tokens + benign_tokens)
        )
    ).collect()
    flagged = {
        row.doc_id: span[1:]
        for row in results
        for span in row.spans
        if span.kind == "random"
    }
    assert max(flagged) < len(random_tokens) and len(flagged) >= 0.98 * len(
        random_tokens
    )
    assert all(
        span == (3, 3 + len(random_tokens[doc_id])) for doc_id, span in flagged.items()
    )


def test_flags_borderline_token_only_when_corpus_has_many_random_tokens(spark):
    def detect_span_kinds(other_tokens: list[str]) -> list[str]:
        docs_df = make_documents(
            spark, [(0, "0a0f3c00e1b207d9040c0865e0"), (1, " ".join(other_tokens))]
        )
        return [
            span.kind
            for span in scan_secrets(docs_df).filter("doc_id = 0").first().spans
        ]

    rng = random.Random(2)
    assert detect_span_kinds([]) == detect_span_kinds(["ab" * 13] * 50) == ["hex"]
    assert detect_span_kinds([rng.randbytes(13).hex() for _ in range(200)]) == [
        "hex",
        "random",
    ]


def test_detects_sequential_patterns_despite_uniform_character_counts(spark):
    digits = "0123456789abcdef"
    tokens = [
        digits * 6,
        "0f1e2d3c4b5a6978" * 6,
        "".join(random.Random(3).sample(digits * 6, 96)),
    ]
    p_values_df = make_df(spark, "token string", zip(tokens)).select(
        randomness_p_value(F.col("token"), F.lit(digits))
    )
    p_ascending, p_alternating, p_shuffled = (row[0] for row in p_values_df.collect())
    assert max(p_ascending, p_alternating) < 1e-8 and p_shuffled > 0.05


def test_infers_narrowest_encoding(spark):
    expected = {
        "0a": "hex",
        "0A": "upper_hex",
        "Z2": "base32",
        "z9": "base62",
        "z+": "base64",
        "z_": "base64url",
    }
    expected |= {"42": None, "+_": None}
    tokens_df = make_df(spark, "token string", zip(expected))
    assert (
        dict(tokens_df.select("token", infer_encoding(F.col("token"))).collect())
        == expected
    )


def test_sample_data_span_counts_and_digests_match_reference(spark, larger_sample_dir):
    results_by_id = {
        row.doc_id: row for row in document_secrets(spark, larger_sample_dir).collect()
    }
    for doc in read_sample_rows(larger_sample_dir, "documents"):
        spans, row = expected_secret_spans(doc["text"]), results_by_id.pop(
            doc["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not results_by_id


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents(spark, [])).collect() == []
