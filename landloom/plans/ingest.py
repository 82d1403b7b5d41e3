"""Ingest raw scene samples into the collection that all composites read from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.bands import BANDS
from landloom.functions.geometry import EARTH
from landloom.operators.observations import REQUIRED_COLUMNS, SAMPLE_KEY
from landloom.operators.skew import deduplicate_and_cluster
from landloom.sources.storage import exists, materialize, qualify_path
from landloom.sources.tables import SCHEMAS, read_parquet, require_columns

_ROW_KEY = ["acquired", *SAMPLE_KEY]


def ingest(observations: DataFrame, folder: str) -> DataFrame:
    """Append valid rows to ``folder/collection``, partitioned by date, and invalid rows to ``folder/quarantine``.

    The load is idempotent: only rows that are not already stored are appended, so an interrupted load can be
    completed by rerunning it. Returns the counts per acquisition date.
    """
    require_columns(observations, REQUIRED_COLUMNS)
    spark = observations.sparkSession
    folder = qualify_path(spark, folder)
    rows_with_reason = observations.withColumn("reason", _quarantine_reason())
    daily_counts = materialize(_count_arrivals_by_date(rows_with_reason))
    date_filter = (
        _date_partition_filter(daily_counts)
        if exists(f"{folder}/collection")
        else F.lit(True)
    )

    def filter_new_rows(table_name: str, df: DataFrame) -> DataFrame:
        if not exists(f"{folder}/{table_name}"):
            return df
        existing_rows = read_parquet(spark, df.schema, f"{folder}/{table_name}").filter(
            date_filter
        )
        return (
            df
            if existing_rows.isEmpty()
            else df.join(existing_rows, _ROW_KEY, "anti").select(df.columns)
        )

    valid_rows = filter_new_rows(
        "collection", rows_with_reason.filter(F.isnull("reason")).drop("reason")
    )
    # Nest date partitions under month partitions so that a reader can list a whole month in one task.
    month = {"month": F.trunc("acquired", "month")}
    clustered_rows = deduplicate_and_cluster(
        valid_rows.withColumns(month),
        ["month", "acquired"],
        daily_counts.withColumns(month),
    )
    sorted_rows = clustered_rows.sortWithinPartitions("month", "acquired", "scene_id")
    sorted_rows.write.mode("append").partitionBy("month", "acquired").parquet(
        f"{folder}/collection"
    )
    invalid_rows = filter_new_rows(
        "quarantine", rows_with_reason.filter(F.isnotnull("reason")).distinct()
    )
    invalid_rows.write.mode("append").parquet(f"{folder}/quarantine")
    return _join_stored_counts(
        daily_counts, read_collection(spark, folder).filter(date_filter)
    )


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested observations. Date filters benefit from partition pruning."""
    return read_parquet(spark, SCHEMAS["observations"], f"{folder}/collection")


def _quarantine_reason() -> Column:
    return (
        F.when(F.isnull("pixel_qa"), "no_quality_flags")
        .when(F.coalesce(*BANDS).isNull(), "no_bands")
        .when(~EARTH.contains(), "impossible_position")
    )


def _date_partition_filter(df: DataFrame) -> Column:
    """Build a partition-pruning predicate that matches only the acquisition dates in ``df``."""
    return F.col("acquired").isin(
        [row.acquired for row in df.select("acquired").distinct().collect()]
    )


def _count_arrivals_by_date(rows_with_reason: DataFrame) -> DataFrame:
    key_counts = rows_with_reason.groupBy(
        *_ROW_KEY, F.isnotnull("reason").alias("is_unusable")
    ).count()
    return key_counts.groupBy("acquired").agg(
        F.sum("count").alias("n_rows"),
        F.max("count").alias("most_copies"),
        (F.sum("count") - F.count("*")).alias("n_repeats"),
        F.count_if("is_unusable").alias("n_quarantined"),
    )


def _join_stored_counts(daily_counts: DataFrame, collection: DataFrame) -> DataFrame:
    input_counts = daily_counts.select(
        "acquired", F.col("n_rows").alias("n_read"), "n_repeats", "n_quarantined"
    )
    stored_counts = collection.groupBy("acquired").agg(
        F.count("*").alias("n_stored"), F.count_distinct("scene_id").alias("n_scenes")
    )
    return input_counts.join(stored_counts, "acquired", "left").fillna(0)
