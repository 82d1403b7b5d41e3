"""End-to-end pipeline tests on a corpus that exercises every stage. The toxic word is synthetic."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from landloom.llm.queries import VOCABULARY
from landloom.llm.tokens import vocabulary_file
from tests.llm.corpus import make_documents, make_df, random_text, words_of


def make_data_dir(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_packed_sequences_reflect_every_pipeline_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        n: f"{random_text(rng, 30)}\n{random_text(rng, 30)}" for n in range(120)
    } | {None: random_text(rng, 9), 400: "my own line"}
    toxic_rows = [
        (200 + n, f"{random_text(rng, 30)} zorpish {random_text(rng, 30)}")
        for n in range(40)
    ]
    duplicate_rows = [
        (400, f"{clean_texts[0]}\nmy own line"),
        (401, clean_texts[1]),
        (402, clean_texts[2].replace("\n", " ") + " more"),
    ]
    rows = [
        *list(clean_texts.items())[:-1],
        *toxic_rows,
        *duplicate_rows,
        (3, clean_texts[3]),
        (500, None, None, None),
        (501, ""),
    ]
    labels = [(n, 0) for n in range(120)] + [(n, 1) for n, _ in toxic_rows]
    pieces = corpus_pipeline.run(
        spark, make_data_dir(spark, tmp_path, rows, labels)
    ).collect()

    tokenizer = Tokenizer.from_file(vocabulary_file(VOCABULARY))
    decoded_by_doc = defaultdict(list)
    for piece in pieces:
        decoded_by_doc[piece.doc_id].append(
            tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        )
    assert {
        doc_id: max(texts, key=len) for doc_id, texts in decoded_by_doc.items()
    } == clean_texts
    n_words = sum(
        len(words_of(text)) for texts in decoded_by_doc.values() for text in texts
    )
    assert n_words == sum(len(words_of(text)) for text in clean_texts.values()) * 3 // 2
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.15 * sum(piece.length for piece in pieces) / 1024
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
