"""Publish runs to the catalog of dated assets, the image collection and the map collection."""

import math
import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.batches import columns_ddl
from landloom.functions import paths
from landloom.functions.classes import (
    BARE,
    PROBABILITIES,
    is_classified,
    map_class,
    probabilities_without_nan,
)
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.operators.layout import (
    PlacementResult,
    place_predictions,
    place_scores,
    deduplicate_overlapping_pixels,
)
from landloom.operators.listing import (
    deduplicate_objects,
    is_kind,
    check_run_publishability,
    reconcile_shards,
    select_run_objects,
)
from landloom.operators.maps import PIXEL_KEY
from landloom.operators.sidecars import parse_run_layouts
from landloom.operators.skew import broadcast_if_small, skew_join
from landloom.sources.files import list_runs
from landloom.sources.storage import list_dir, materialize, qualify_path
from landloom.sources.tables import (
    SCHEMAS,
    append_report,
    rebalance_by,
    read_latest_reports,
    read_parquet,
)
from landloom.sources.versioned import VersionedTable

_IMAGE_SCHEMA = (
    "run_folder string, x bigint, y bigint, time_start date, lon double, lat double, prediction bigint, "
    f"{columns_ddl('float', *PROBABILITIES)}, upload string"
)
_MAP_SCHEMA = f"{SCHEMAS['map_pixels']}, prediction bigint, confidence double, valid boolean, n_clear bigint"
_PUBLISH_REPORTS = "publish_reports"
_UPLOAD_REPORTS = "upload_reports"


class Catalog:
    """Catalog of published assets, one row per ``asset_id``, and their prediction files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key_schema = "asset_id string, time_start date"
        year_partition = F.year("time_start")
        asset_schema = f"{key_schema}, run_folder string, sidecar string, n_files bigint, n_bytes bigint"
        self.assets = VersionedTable(
            spark, f"{folder}/assets", asset_schema, year_partition
        )
        self.files = VersionedTable(
            spark, f"{folder}/asset_files", f"{key_schema}, path string", year_partition
        )
        self._spark = spark
        self._bucket = qualify_path(spark, folder).rpartition("/")[2]

    def register_maps(
        self, dates: Iterable[date], files: DataFrame | None = None, **lineage: str
    ) -> None:
        """Upsert one asset per date, named after the catalog folder, whether or not the asset has files.

        ``files`` has ``time_start``, ``path`` and ``size_bytes``. ``lineage`` may set ``run_folder`` and ``sidecar``.
        """
        files = files or read_parquet(
            self._spark, "time_start date, path string, size_bytes bigint"
        )
        map_dates = self._spark.range(1).select(
            F.explode(F.lit(list(dates)).cast("array<date>")).alias("time_start")
        )
        asset_cols = {
            name: F.lit(lineage.get(name)).cast("string")
            for name in ("run_folder", "sidecar")
        }
        asset_cols["asset_id"] = F.concat(
            F.lit(f"{self._bucket}/{paths.ASSET_PREFIX}"), "time_start"
        )
        file_stats = files.groupBy("time_start").agg(
            F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes")
        )
        self.register(
            map_dates.join(file_stats, "time_start", "left")
            .fillna(0)
            .withColumns(asset_cols),
            files.withColumns(asset_cols),
        )

    def register(self, assets: DataFrame, files: DataFrame) -> None:
        """Upsert assets. Their files are committed first so that an asset is never visible without them."""
        self.files.upsert(files, ["asset_id"], replaced=assets)
        self.assets.upsert(assets, ["asset_id"])


def publish_runs(listing: DataFrame, folder: str) -> DataFrame:
    """Register each listed run that has a sidecar and predictions in the catalog at ``folder``.

    Returns the status of every run; :func:`read_unpublished_runs` lists those that cannot be published.
    """
    objects = select_run_objects(deduplicate_objects(listing))
    is_published = F.col("status") == "published"
    runs = materialize(check_run_publishability(objects))
    files = skew_join(
        objects.filter(is_kind("output_shard")),
        runs.filter(is_published),
        ["run_folder"],
    )
    Catalog(listing.sparkSession, folder).register(runs.filter(is_published), files)
    reason = F.when(~is_published, F.col("status")).alias("reason")
    append_report(runs.select("run_folder", reason), folder, _PUBLISH_REPORTS)
    return runs


def read_unpublished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the runs whose latest registration attempt failed, with the ``reason``."""
    return read_latest_reports(spark, folder, _PUBLISH_REPORTS, "run_folder").dropna()


def read_rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the runs whose latest upload or merge was rejected, with the ``reason``."""
    return read_latest_reports(spark, folder, _UPLOAD_REPORTS, "run_folder").dropna()


def _record_run_outcomes(placement: PlacementResult, folder: str) -> DataFrame:
    """Append each run's outcome to the upload reports and return the rejected runs."""
    outcomes = placement.refused.unionByName(
        placement.accepted, allowMissingColumns=True
    )
    return append_report(outcomes, folder, _UPLOAD_REPORTS).dropna()


class ImageCollection:
    """Stores one dated, georeferenced image per run.

    An upload writes its pixels to a new folder, partitioned by date, and then points each of its runs at it. A
    re-upload therefore replaces its own runs atomically without reading or rewriting the pixels of other runs.
    Every upload returns its rejected runs with the reason; see also :func:`read_rejected_runs`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        year_partition = F.year(paths.run_date("run_folder"))
        self._uploads = VersionedTable(
            spark,
            f"{folder}/images",
            "run_folder string, upload string",
            year_partition,
        )

    def upload_scores(self, scores: DataFrame, listing: DataFrame) -> DataFrame:
        """Store the runs that are fully covered by a table of pixel scores."""
        return self._store(place_scores(scores, parse_run_layouts(listing)))

    def upload_files(
        self, files: DataFrame, listing: DataFrame, barred: DataFrame | None = None
    ) -> DataFrame:
        """Store runs with complete, valid prediction files. Runs in ``barred`` are rejected with the given reason."""
        if barred is None:
            return self._store(place_predictions(files, parse_run_layouts(listing)))
        eligible_files = skew_join(
            files.withColumn("run_folder", paths.run_folder()),
            barred,
            ["run_folder"],
            "anti",
        )
        placement = place_predictions(eligible_files, parse_run_layouts(listing))
        return self._store(placement._replace(refused=placement.refused.union(barred)))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read each run's current pixels, optionally filtered by date. Only the matching upload folders are listed."""
        run_date = paths.run_date("run_folder")
        current_uploads = (
            self._uploads.read()
            if dates is None
            else self._uploads.read().filter(run_date.isin(*dates))
        )
        partition_paths = []
        for upload_id, partitions in (
            current_uploads.groupBy("upload")
            .agg(F.collect_set(F.concat(F.lit("day="), run_date)))
            .collect()
        ):
            folder = f"{self._folder}/pixels/{upload_id}"
            partition_paths += [
                f"{folder}/{name}"
                for name in {entry.base_name for entry in list_dir(folder)}
                & set(partitions)
            ]
        pixels = read_parquet(self._spark, _IMAGE_SCHEMA, *partition_paths)
        return pixels.join(
            broadcast_if_small(current_uploads), ["run_folder", "upload"], "semi"
        ).drop("upload")

    def _store(self, placement: PlacementResult) -> DataFrame:
        upload_id = uuid.uuid4().hex
        rejected_runs = _record_run_outcomes(placement, self._folder)
        pixels = placement.pixels.withColumns(
            {"upload": F.lit(upload_id), "day": F.col("time_start")}
        )
        # Split large runs across files, and sort so that a run filter skips row groups of other runs on the same date.
        sorted_pixels = rebalance_by(pixels, "run_folder").sortWithinPartitions(
            "day", "run_folder"
        )
        sorted_pixels.write.partitionBy("day").parquet(
            f"{self._folder}/pixels/{upload_id}"
        )
        self._uploads.upsert(
            placement.accepted.withColumn("upload", F.lit(upload_id)), ["run_folder"]
        )
        return rejected_runs


def upload_run_folders(spark: SparkSession, run_folders: str, folder: str) -> DataFrame:
    """Store the image of each run folder that matches a pattern, merge it into the maps and register it.

    Predictions older than their input shard would be georeferenced incorrectly, so their run is rejected.
    Re-uploading a run removes all of its previous pixels from the map.
    Returns each run's ``status``: either ``published`` or the reason it was not published.
    """
    objects = select_run_objects(list_runs(spark, run_folders))
    images = ImageCollection(spark, folder)
    if objects.isEmpty():
        raise FileNotFoundError(
            f"no folder BUCKET/DATE with exported or predicted files matches {run_folders}"
        )
    outdated_runs = (
        reconcile_shards(objects)
        .filter(F.col("status") == "outdated")
        .select("run_folder", "status")
        .distinct()
    )
    prediction_files = objects.filter(is_kind("output_shard")).select(
        "path", "location", "size_bytes"
    )
    rejected_runs = images.upload_files(
        prediction_files, objects, barred=materialize(outdated_runs)
    )

    accepted_objects = materialize(
        skew_join(objects, rejected_runs, ["run_folder"], "anti")
    )
    _merge_images_into_maps(
        images,
        materialize(accepted_objects.select("run_folder", "run_date").distinct()),
        open_map_collection(spark, folder),
    )
    return (
        publish_runs(accepted_objects, folder)
        .select("run_folder", "status")
        .union(rejected_runs)
    )


def _merge_images_into_maps(
    images: ImageCollection, runs: DataFrame, maps: VersionedTable
) -> None:
    """Remove the runs' previous pixels from the maps for their dates, then upsert the current images."""
    dates = [row.run_date for row in runs.select("run_date").distinct().collect()]
    current_pixels = materialize(
        as_map_rows(deduplicate_overlapping_pixels(images.read(dates)))
    )
    other_run_pixels = maps.read(map(str, dates)).join(
        broadcast_if_small(runs), "run_folder", "anti"
    )
    maps.replace(
        other_run_pixels.join(current_pixels, list(PIXEL_KEY), "anti").unionByName(
            current_pixels
        ),
        map(str, dates),
    )


def open_map_collection(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the map collection shared by yearly runs, backfills, uploads and merges, partitioned by ``time_start``.

    Its schema is compatible with ``map_pixels``. ``n_clear`` and ``run_folder`` are null where unknown.
    """
    return VersionedTable(
        spark,
        f"{folder}/maps",
        f"{_MAP_SCHEMA}, run_folder string",
        F.col("time_start"),
    )


def as_map_rows(pixels: DataFrame, region: Region = EXPORT_REGION) -> DataFrame:
    """Convert a region's dated cells to collection rows: shift to its grid, add missing columns and replace NaNs."""
    if region.cell_size != EXPORT_REGION.cell_size:
        raise ValueError(
            f"the collection has cells of {EXPORT_REGION.cell_size} degrees, not {region.cell_size}"
        )
    default_cols = {
        "prediction": F.coalesce(map_class(), F.lit(BARE)).cast("bigint"),
        "confidence": F.when(is_classified(), F.greatest(*PROBABILITIES)).cast(
            "double"
        ),
        "valid": is_classified().eqNullSafe(True),
        "n_clear": F.lit(None).cast("bigint"),
        "run_folder": F.lit(None).cast("string"),
    }
    origin_offset = (
        region.west - EXPORT_REGION.west,
        EXPORT_REGION.north - region.north,
    )
    cell_cols = {
        axis: F.col(axis) + math.floor(degrees / region.cell_size + 0.5)
        for axis, degrees in zip(CELL, origin_offset)
    }
    probability_cols = {
        name: value.cast("float") for name, value in probabilities_without_nan().items()
    }
    missing_cols = {
        name: value
        for name, value in default_cols.items()
        if name not in pixels.columns
    }
    return pixels.withColumns(missing_cols | cell_cols | probability_cols)


def store_maps(map_pixels: DataFrame, folder: str) -> None:
    """Write complete maps, overwriting only their date partitions, and register them as assets without files."""
    spark = map_pixels.sparkSession
    dates = open_map_collection(spark, folder).replace(as_map_rows(map_pixels))
    Catalog(spark, folder).register_maps(map(date.fromisoformat, dates))


class MergeResult(NamedTuple):
    """The merged collection, with the merge action for each pixel, and the rejected runs."""

    pixels: DataFrame
    refused: DataFrame


def merge_into_collection(
    scores: DataFrame, listing: DataFrame, folder: str
) -> MergeResult:
    """Upsert fully scored runs by date and cell. Affected maps are replaced atomically; others are unchanged."""
    placement = place_scores(scores, parse_run_layouts(listing))
    collection = open_map_collection(scores.sparkSession, folder)
    rejected_runs = _record_run_outcomes(placement, folder)
    updates = materialize(as_map_rows(deduplicate_overlapping_pixels(placement.pixels)))
    affected_dates = {
        row.time_start.isoformat()
        for row in updates.select("time_start").distinct().collect()
    }
    row_struct = F.struct(collection.schema.names)
    target = collection.read(affected_dates).select(*PIXEL_KEY, row_struct.alias("old"))
    source = updates.select(*PIXEL_KEY, row_struct.alias("new"))
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    merged = target.join(source, list(PIXEL_KEY), "full").select(
        F.coalesce("new", "old").alias("pixel"), action
    )
    merged = materialize(merged.select("pixel.*", "action"))
    collection.replace(merged)
    unchanged = collection.read(
        collection.versions().keys() - affected_dates
    ).withColumn("action", F.lit("kept"))
    return MergeResult(
        merged.unionByName(unchanged).select(
            *PIXEL_KEY, *PROBABILITIES, "action", "run_folder"
        ),
        rejected_runs,
    )
