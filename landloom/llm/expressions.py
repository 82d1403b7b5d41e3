"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside higher-order functions."""
    return F.transform(F.array(value), func)[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, level: Column) -> Column:
        step = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - step), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))),
            values,
            add_shifted,
        )

    return bind_once(numbers, scan)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_SPACE}+")), F.lit(0)).cast(
        "long"
    )


def wrap_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``columns``, avoiding name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unwrap_documents(wrapped_docs: DataFrame, text: Column) -> DataFrame:
    """Flatten :func:`wrap_documents` rows and replace their text, updating ``n_chars`` (if present) on changed rows."""
    rewritten = wrapped_docs.select("doc", text.alias("new_text"))
    doc = F.col("doc").withField("text", F.col("new_text"))
    doc_schema = wrapped_docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        changed = F.col("new_text") != F.col("doc.text")
        doc = doc.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("doc.n_chars"))
        )
    return rewritten.select(doc.alias("doc")).select("doc.*")
