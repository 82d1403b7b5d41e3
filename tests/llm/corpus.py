"""Helpers for building small synthetic corpora, and pure Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " wide spaces ",
    "ÄÖ 😀 ÄÖ\r\n\r\nlast\n",
]
# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block count deleted doc draw features fingerprint group kept key length n n_words name node offset piece pos "
    "root score sequence_id size spans taken tile"
).split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add ``CONFLICTING_COLUMNS``."""
    rows_with_defaults = (
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    )
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows_with_defaults))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. Operators must not read or modify them."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, table_name: str, query: str) -> list[tuple]:
    """Run a DuckDB query against one sample table and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(query).fetchall()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    return " ".join(
        "".join(rng.choices("aeioumnrst", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def smallest_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}
