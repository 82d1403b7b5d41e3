"""Strict parsing of JSON run metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, ddl: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is a single JSON object matching ``ddl``."""
    wrapped = F.concat(F.lit('{"item": '), json_col, F.lit("}"))
    parsed = F.when(
        _is_single_json_value(json_col),
        F.from_json(wrapped, f"item struct<{ddl}>, fault string", _STRICT),
    )
    # Use a generator (explode) so the optimizer does not repeat the parse in every expression that references it.
    parsed_df = df.withColumn(output_col, F.explode(F.array(parsed)))
    envelope = F.col(output_col)
    return parsed_df.withColumn(
        output_col, F.when(envelope["fault"].isNull(), envelope["item"])
    )


def _is_single_json_value(json_col: str) -> Column:
    """True if the column contains exactly one JSON value.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped in an array with its own hash
    as a sentinel. A string cannot contain its own hash, so the array ends with it only if the whole input was parsed.
    """
    sentinel = F.sha2(json_col, 256)
    values = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT,
    )
    return F.slice(values, 2, 2) == F.array(sentinel)
