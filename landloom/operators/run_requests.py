"""Validate run requests and derive each run's date window, paths and asset ID."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import paths
from landloom.functions.dates import utc_day, year_earlier
from landloom.functions.documents import with_json_object

_BUCKET_NAME_PATTERN = r"\A[a-z0-9._-]+\z"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the ``bucket`` and ``run_date`` of each request; both are null if the body is invalid."""
    # Parse the field as a variant to keep its JSON type; as a string, the number 7 would be a valid bucket name.
    raw_input = F.col("stated.input")
    bucket = raw_input.try_cast("string")
    is_valid = (F.schema_of_variant(raw_input) == "STRING") & bucket.rlike(
        _BUCKET_NAME_PATTERN
    )
    return with_json_object(requests, "stated", "body", "input: variant").select(
        "request_id",
        F.when(is_valid, bucket).alias("bucket"),
        F.when(is_valid, utc_day("requested_at")).alias("run_date"),
    )


def collect_requested_dates(requests: DataFrame) -> list[date]:
    """Return the sorted distinct run dates of the valid requests."""
    return sorted(
        row.run_date
        for row in parse_requests(requests)
        .select("run_date")
        .dropna()
        .distinct()
        .collect()
    )


def plan_runs(requests: DataFrame) -> DataFrame:
    """Return each request's status (rejected, repeat or planned), date window, paths and asset ID."""
    date_str = F.col("run_date").cast("string")
    runs = parse_requests(requests).withColumn(
        "run_folder", F.concat(F.lit(paths.SCHEME), "bucket", F.lit("/"), date_str)
    )
    first_requests = runs.groupBy("run_folder").agg(
        F.min("request_id").alias("request_id"), F.lit(True).alias("is_first")
    )
    status = (
        F.when(F.isnull("bucket"), "rejected")
        .when(F.col("is_first"), "planned")
        .otherwise("repeat")
    )
    return runs.join(first_requests.drop("run_folder"), "request_id", "left").select(
        "request_id",
        status.alias("status"),
        "run_date",
        year_earlier("run_date").alias("window_start"),
        "run_folder",
        F.concat(date_str, F.lit(f"/{paths.INPUT_STAGE}/{paths.INPUT_PREFIX}")).alias(
            "file_prefix"
        ),
        F.concat(
            "run_folder", F.lit(f"/{paths.INPUT_STAGE}/*{paths.INPUT_SUFFIX}")
        ).alias("input_pattern"),
        F.concat("run_folder", F.lit(f"/{paths.OUTPUT_STAGE}/")).alias("output_dir"),
        paths.asset_id().alias("asset_id"),
    )
