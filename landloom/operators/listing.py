"""Per-run file inventory, progress and retention reports derived from an object storage listing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions import paths
from landloom.functions.dates import MICROS_PER_DAY, utc_midnight
from landloom.operators.skew import GroupOps, apply_per_group

RETENTION_DAYS = 365


def is_kind(*kinds: str) -> Column:
    """Check whether a parsed object's ``kind`` is one of ``kinds``."""
    return F.col("kind").isin(*kinds)


def parse_paths(listing: DataFrame) -> DataFrame:
    """Add each object's ``kind`` and path components. The components are null for objects outside any run."""
    path_components = {
        "run_folder": paths.run_folder(),
        "bucket": paths.bucket(),
        "run_date": paths.run_date(),
        "stage": paths.stage(),
        "file_name": paths.file_name(),
    }
    belongs_to_run = ~is_kind("stray")
    parsed = {
        name: F.when(belongs_to_run, component)
        for name, component in path_components.items()
    }
    parsed["shard"] = F.when(is_kind("input_shard", "output_shard"), paths.shard_key())
    return listing.withColumn("kind", paths.object_kind()).withColumns(parsed)


def select_run_objects(listing: DataFrame) -> DataFrame:
    """Return the parsed objects that belong to a run, without deduplicating them."""
    return parse_paths(listing).filter(~is_kind("stray"))


def deduplicate_objects(listing: DataFrame) -> DataFrame:
    """Return distinct object metadata rows, excluding the object body."""
    return listing.select("path", "size_bytes", "created_at").distinct()


def check_run_publishability(objects: DataFrame) -> DataFrame:
    """Summarize each run's asset ID, sidecar, prediction files and publish status from deduplicated run objects."""
    is_output = is_kind("output_shard")
    runs = objects.groupBy("run_folder").agg(
        paths.asset_id().alias("asset_id"),
        paths.run_date("run_folder").alias("time_start"),
        F.min(F.when(is_kind("json"), F.col("path"))).alias("sidecar"),
        F.count_if(is_output).alias("n_files"),
        F.sum(F.when(is_output, F.col("size_bytes")).otherwise(0)).alias("n_bytes"),
    )
    status = F.when(F.isnull("sidecar"), "no_sidecar").when(
        F.col("n_files") == 0, "no_predictions"
    )
    return runs.withColumn("status", status.otherwise("published"))


def reconcile_shards(listing: DataFrame) -> DataFrame:
    """Report prediction file status per run and shard key: done, missing, empty, outdated, orphaned or ambiguous."""
    is_input = is_kind("input_shard")
    is_output = is_kind("output_shard")
    n_inputs = F.count_if(is_input)
    n_outputs = F.count_if(is_output)
    input_time, output_time = (
        F.max(F.when(condition, F.col("created_at")))
        for condition in (is_input, is_output)
    )
    status = (
        F.when(F.col("shard") == "", "no_key")
        .when(F.greatest(n_inputs, n_outputs) > 1, "collision")
        .when(n_inputs == 0, "orphan")
        .when(n_outputs == 0, "missing")
        .when(F.max(F.when(is_output, F.col("size_bytes"))) <= 0, "empty")
        .when(output_time < input_time, "outdated")
        .otherwise("done")
    )
    shards = parse_paths(deduplicate_objects(listing)).filter(
        is_kind("input_shard", "output_shard")
    )
    return shards.groupBy("run_folder", "shard").agg(
        n_inputs.cast("int").alias("n_inputs"),
        n_outputs.cast("int").alias("n_outputs"),
        status.alias("status"),
    )


def compute_stage_timings(listing: DataFrame) -> DataFrame:
    """Compute stage durations and scoring throughput from file timestamps for each run with shards.

    Export runs from the first input shard to the last, and scoring from there to the last output shard.
    The scoring duration is null if the last output is missing or not newer than the last input.
    """
    is_input = is_kind("input_shard")
    is_output = is_kind("output_shard")
    exported_at, scored_at = (
        F.when(condition, F.col("created_at")) for condition in (is_input, is_output)
    )

    def seconds_between(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

    scoring_seconds = seconds_between(F.max(exported_at), F.max(scored_at))
    shards = parse_paths(deduplicate_objects(listing)).filter(
        is_kind("input_shard", "output_shard")
    )
    runs = shards.groupBy("run_folder").agg(
        F.min(exported_at).alias("started_at"),
        F.sum(F.when(is_input, F.col("size_bytes")).otherwise(0)).alias("input_bytes"),
        F.sum(F.when(is_output, F.col("size_bytes")).otherwise(0)).alias(
            "output_bytes"
        ),
        seconds_between(F.min(exported_at), F.max(exported_at)).alias("export_seconds"),
        F.when(scoring_seconds > 0, scoring_seconds).alias("scoring_seconds"),
    )
    return runs.withColumn(
        "bytes_per_second", F.col("input_bytes") / F.col("scoring_seconds")
    )


def flag_expired_objects(
    listing: DataFrame, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Deduplicate objects and add their age and expiry status as of the start of ``today``.

    ``breaks_run`` flags expired objects whose run still has unexpired objects.
    """

    def add_min_age(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        return group_ops.attach(group_ops.distinct(df), youngest=F.min("age_days"))

    age_days = F.floor(
        (F.unix_micros(utc_midnight(today)) - F.unix_micros("created_at"))
        / MICROS_PER_DAY
    )
    run_key = F.when(paths.is_run_object(), paths.run_folder()).otherwise("")
    with_age = listing.withColumns({"run": run_key, "age_days": age_days.cast("int")})
    belongs_to_run = F.col("run") != ""
    is_expired = F.col("age_days") >= retention_days
    return apply_per_group(with_age, ["run"], add_min_age).select(
        *listing.columns,
        F.when(belongs_to_run, F.col("run")).alias("run_folder"),
        "age_days",
        is_expired.alias("expired"),
        (belongs_to_run & is_expired & (F.col("youngest") < retention_days)).alias(
            "breaks_run"
        ),
    )
