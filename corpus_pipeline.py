"""Pipeline from raw documents to training sequences: toxicity filtering, line dedup, near dedup, mixing, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but the last preserve
the input columns. See each stage's operator for how it handles malformed rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from landloom.llm.line_dedup import drop_repeated_lines
from landloom.llm.minhash import MinMaxHashing, drop_near_duplicates
from landloom.llm.mixing import mix_sources
from landloom.llm.packing import pack_pieces
from landloom.llm.queries import (
    RECIPE,
    SEQUENCE_TOKENS,
    read_corpus_table,
    training_labels,
    training_pieces,
)
from landloom.llm.tables import scratch_tables, stored
from landloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents at or above their language's threshold."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents that contain only duplicates."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (80% similarity on five-word shingles) and all documents with no words."""
    return drop_near_duplicates(docs, MinMaxHashing(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per document and epoch; drop documents with no words."""
    return mix_sources(docs, RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return each chunk with its ids and position in a sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
