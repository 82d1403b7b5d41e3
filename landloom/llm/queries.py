"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.llm.capture_index import lookup_captures, write_index
from landloom.llm.embedding_dedup import (
    CollisionCountingLSH,
    find_near_duplicate_vectors,
)
from landloom.llm.line_dedup import deduplicate_lines
from landloom.llm.minhash import MinMaxHashing, cluster_near_duplicates
from landloom.llm.mixing import MixConfig, plan_mix
from landloom.llm.packing import pack_pieces
from landloom.llm.quality import evaluate_quality
from landloom.llm.secret_scan import scan_secrets
from landloom.llm.tables import create_app_temp_dir
from landloom.llm.tokens import tokenize_pieces, vocabulary_file
from landloom.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from landloom.llm.warc import read_records, write_archives
from landloom.sources.tables import table_location

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.json"
RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_location(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of token IDs, each with an ``ids_crc32`` checksum."""
    pieces = tokenize_pieces(
        docs, vocabulary_file(VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's sequence and offset."""
    return pack_pieces(
        training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster within its label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        CollisionCountingLSH(threshold=0.93),
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
"""


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at Jaccard similarity >= 0.8 over two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, MinMaxHashing(shingle_words=2, threshold=0.8)
    ).drop("n_rows")


DOCUMENT_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), pairs AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle FROM pairs WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT o.doc_id, other FROM overlap o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix of 150% of the corpus, capped at two epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), RECIPE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs seen earlier in the corpus from each document, except short, rare, isolated lines."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.7 and at the per-language threshold."""
    scored = classify_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return metadata for the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    crawl_dir = create_app_temp_dir(spark, "crawl")
    write_index(
        write_archives(pages, f"{crawl_dir}/archives", CRAWL_TIME), f"{crawl_dir}/index"
    )
    records = read_records(
        lookup_captures(pages, f"{crawl_dir}/index"), f"{crawl_dir}/archives"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
