"""Input table schemas and readers, and helpers for plain Parquet output tables."""

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landloom.batches import columns_ddl
from landloom.functions.bands import BANDS
from landloom.functions.classes import PROBABILITIES

SCHEMAS = {
    "observations": (
        "scene_id bigint, tile_id bigint, acquired date, ingested_at timestamp, "
        f"lon double, lat double, pixel_qa int, {columns_ddl('int', *BANDS)}, b10 int"
    ),
    "shard_files": "path string, modified_at timestamp, content binary",
    "band_patches": f"path string, end_offset bigint, {columns_ddl('array<float>', *BANDS)}",
    "pixel_scores": "run_folder string, pixel_key string, probabilities array<double>, scored_at timestamp",
    "run_files": "path string, size_bytes bigint, created_at timestamp, body string",
    "map_pixels": f"time_start date, grid_col bigint, grid_row bigint, {columns_ddl('float', *PROBABILITIES)}",
    "field_points": "point_id bigint, lon double, lat double, surveyed_on date, land_class int",
    "export_areas": "area_id bigint, area_name string, rings array<array<struct<lon: double, lat: double>>>",
    "model_weights": (
        "model_name string, hidden_weights array<array<double>>, hidden_bias array<double>, "
        "output_weights array<array<double>>, output_bias array<double>"
    ),
    "run_requests": "request_id bigint, requested_at timestamp, body string",
}

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema.

    Spark reads missing columns as nulls, so list any columns that must exist in the files in ``required``.
    """
    location = table_location(data_dir, name)
    if required:
        require_columns(spark.read.parquet(location), required)
    return read_parquet(spark, SCHEMAS[name], location)


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    present = {column.lower() for column in df.columns}
    if missing := [column for column in required if column not in present]:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream the files added to an input table, regardless of their modification times."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.schema(SCHEMAS[name]).parquet(
        table_location(data_dir, "{" + name + "}")
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str
) -> DataFrame:
    """Read Parquet directories with exactly the schema's columns; return an empty DataFrame if none are given."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.schema(schema).parquet(*locations)
        if locations
        else spark.createDataFrame([], schema).limit(0)
    )
    return df if df.columns == schema.names else df.select(schema.names)


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the Parquet table ``output_dir/name`` and return that table.

    Uses dynamic partition overwrite, so only the partitions present in ``df`` are replaced.
    """
    return _write_parquet(
        df, f"{output_dir}/{name}", partition_by, overwrite_mode="dynamic"
    )


def write_splits(
    df: DataFrame, output_dir: str, name: str, split_column: str
) -> DataFrame:
    """Write ``df`` partitioned by ``split_column`` in one pass, overwriting all existing partitions."""
    return _write_parquet(
        df, f"{output_dir}/{name}", [split_column], overwrite_mode="static"
    )


def append_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append a job's report to ``output_dir/name`` and return it. Other jobs' reports are never overwritten."""
    return write_table(
        df, f"{output_dir}/{name}", f"job={time.time_ns():020d}-{uuid.uuid4().hex}"
    )


def read_latest_reports(
    spark: SparkSession, output_dir: str, name: str, key: str
) -> DataFrame:
    """Return the latest row for each key across all appended reports."""
    reports_df = spark.read.parquet(f"{output_dir}/{name}")
    latest = F.max_by(F.struct(reports_df.drop("job").columns), "job")
    return reports_df.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def _write_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(location)
    return read_parquet(df.sparkSession, df.schema, location)


def rebalance_by(df: DataFrame, *columns: str, n_tasks: int | None = None) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; Spark splits skewed partitions.

    Spark starts from ``n_tasks`` shuffle partitions, or the session default, and coalesces the small ones.
    """
    return (
        df.hint("rebalance", n_tasks, *columns)
        if n_tasks
        else df.hint("rebalance", *columns)
    )


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows written by :func:`write_with_quarantine`."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, output_dir: str, name: str
) -> QuarantineResult:
    """Write rows with a ``reason`` to ``outcome=quarantined`` and all others to ``outcome=accepted``."""
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    table_df = write_splits(
        df.withColumn("outcome", outcome), output_dir, name, "outcome"
    )
    is_accepted = F.col("outcome") == "accepted"
    return QuarantineResult(
        table_df.filter(is_accepted).drop("outcome", "reason"),
        table_df.filter(~is_accepted).drop("outcome"),
    )
