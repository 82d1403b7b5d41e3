"""Queries that execute and monitor runs: export, scoring, publishing and maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.bands import NEAR_INFRARED, RED
from landloom.model import load_model
from landloom.operators import listing, maps, patches, run_requests, sidecars
from landloom.operators.composites import clear_composite
from landloom.plans import backfill, export, publish, retention, score, yearly
from landloom.queries import sql_terms as t
from landloom.queries.inputs import (
    RUN_DATE,
    RUN_YEAR,
    load_deployed_model,
    read_samples,
)
from landloom.sources.storage import new_scratch_path
from landloom.sources.tables import read_table, table_location

_BAND_SUMS = ("n_nonzero", "value_sum", "weighted_sum")


def yearly_land_cover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly pipeline end to end, from scenes through record files to the published map."""
    observations = read_table(spark, data_dir, "observations")
    model = load_deployed_model(spark, data_dir)
    return yearly.run_year(
        observations, RUN_DATE, model, new_scratch_path(spark, "yearly")
    )


_FILLED_COMPOSITE = f"""(
    SELECT grid_col, grid_row, coalesce(n_clear, 0) AS n_clear, {t.HAS_ALL_BANDS} AS complete,
           {t.format_per_band("coalesce({b}::FLOAT, 0) AS {b}")}
    FROM (SELECT DISTINCT grid_col, grid_row FROM {t.SAMPLES} WHERE year(acquired) = 2024)
    LEFT JOIN {t.COMPOSITE} USING (grid_col, grid_row))"""
YEARLY_LAND_COVER_RUN_SQL = f"""
SELECT grid_col, grid_row, DATE '2025-01-01' AS time_start, n_clear, complete AND p IS NOT NULL AS valid, prediction,
       p[1]::FLOAT AS bare_prob, p[2]::FLOAT AS veg_prob, p[3]::FLOAT AS water_prob
FROM {t.with_predictions(_FILLED_COMPOSITE)}"""


def grow_land_cover_collection(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Publish two yearly runs to a collection of existing maps and count class changes between consecutive maps."""
    model = load_model(
        spark, model_location or table_location(data_dir, "model_weights")
    )
    collection_dir = new_scratch_path(spark, "collection")
    publish.store_maps(read_table(spark, data_dir, "map_pixels"), collection_dir)
    for run_date in (RUN_YEAR.start, RUN_DATE):
        yearly.run_year(
            read_table(spark, data_dir, "observations"), run_date, model, collection_dir
        )
    return maps.count_cover_changes(
        publish.open_map_collection(spark, collection_dir).read()
    )


_TWO_COMPOSITES = f"""(
    SELECT make_date(year(acquired) + 1, 1, 1) AS time_start, grid_col, grid_row,
           {t.format_per_band("coalesce((median({b}::DOUBLE) FILTER (clear) / 1e4)::FLOAT, 0) AS {b}")}
    FROM {t.SAMPLES} WHERE year(acquired) IN (2023, 2024) GROUP BY ALL)"""
GROW_LAND_COVER_COLLECTION_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT time_start, grid_col, grid_row, coalesce(class, -1) AS class FROM {t.PIXELS}
    WHERE time_start NOT IN ('2024-01-01', '2025-01-01')
    UNION ALL SELECT time_start, grid_col, grid_row, if(p IS NULL, -1, prediction) FROM {t.with_predictions(_TWO_COMPOSITES)}),
pairs AS (SELECT time_start AS from_date, lead(time_start) OVER (ORDER BY time_start) AS to_date
          FROM (SELECT DISTINCT time_start FROM cells) QUALIFY to_date IS NOT NULL)
SELECT from_date, coalesce(a.class, -2)::INT AS from_class, coalesce(b.class, -2)::INT AS to_class, to_date,
       count(*) AS n_cells
FROM (FROM cells JOIN pairs ON time_start = from_date) a
FULL JOIN (FROM cells JOIN pairs ON time_start = to_date) b USING (from_date, to_date, grid_col, grid_row)
GROUP BY ALL"""


def export_imagery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly composite as sharded record files with a sidecar, and summarize the records."""
    observations = read_table(spark, data_dir, "observations")
    records = export.describe_export(
        export.export_imagery(observations, RUN_DATE, new_scratch_path(spark, "export"))
    )
    return records.select(
        "patch_no", "band", "shard", "record_no", "n_values", *_BAND_SUMS
    )


_BAND_NAMES = f"""upper(unnest([{t.format_per_band("'{b}'")}])) AS band"""
_BAND_VALUES = (
    f"""{_BAND_NAMES}, unnest([{t.format_per_band("{b}::FLOAT::DOUBLE")}]) AS v"""
)
_SHARD = "lpad((patch_no // 63)::VARCHAR, 5, '0') AS shard"
_SUMS = """(count(*) FILTER (v != 0))::INT AS n_nonzero, coalesce(sum(v), 0) AS value_sum,
       coalesce(sum(v * (idx + 1)), 0) AS weighted_sum"""
EXPORT_IMAGERY_SQL = f"""
SELECT patch_no, band, {_SHARD}, (patch_no % 63)::INT AS record_no, 65536 AS n_values, {_SUMS}
FROM (SELECT range AS patch_no, {_BAND_NAMES} FROM range(1269))
LEFT JOIN (SELECT grid_row // 256 * 47 + grid_col // 256 AS patch_no, grid_row % 256 * 256 + grid_col % 256 AS idx,
                  {_BAND_VALUES}
           FROM {t.COMPOSITE}) USING (patch_no, band)
GROUP BY patch_no, band"""


def export_polygon_imagery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly composite of each area of interest as a separate run, and summarize the records."""
    observations = read_table(spark, data_dir, "observations")
    areas = read_table(spark, data_dir, "export_areas")
    records = export.describe_export(
        export.export_areas(
            observations, areas, RUN_DATE, new_scratch_path(spark, "areas")
        )
    )
    return records.select(
        "area_id", "patch_no", "band", "origin_col", "origin_row", "shard", *_BAND_SUMS
    )


EXPORT_POLYGON_IMAGERY_SQL = f"""
WITH composite AS MATERIALIZED (
    SELECT area_id, {t.CELL_COORDS}, {t.BAND_MEDIANS}
    FROM {t.join_containing_areas(f"(SELECT DISTINCT * FROM observations WHERE {t.IS_CLEAR} AND year(acquired) = 2024)")} GROUP BY ALL),
vertices AS (SELECT area_id, unnest(ring, recursive := true)
             FROM (SELECT area_id, unnest(rings) AS ring FROM export_areas)
             WHERE list_bool_and(list_transform(ring, lambda v: coalesce(isfinite(v.lon + v.lat), false)))),
boxes AS MATERIALIZED (
    SELECT area_id, try_cast(min(x) AS BIGINT) AS origin_col, try_cast(min(y) AS BIGINT) AS origin_row,
           max(x) - min(x) + 1 AS width, max(y) - min(y) + 1 AS height
    FROM (SELECT area_id, floor((lon - {t.WEST}) / {t.GRID_STEP}) AS x, floor(({t.NORTH} - lat) / {t.GRID_STEP}) AS y
          FROM vertices SEMI JOIN composite USING (area_id))
    GROUP BY area_id HAVING width * height <= 1e12),
patches AS (SELECT *, unnest(range((ceil(width / 256) * ceil(height / 256))::BIGINT)) AS patch_no FROM boxes)
SELECT area_id, patch_no, band, origin_col, origin_row, {_SHARD}, {_SUMS}
FROM (SELECT *, {_BAND_NAMES} FROM patches)
LEFT JOIN (SELECT area_id, grid_col - origin_col AS x, grid_row - origin_row AS y, y % 256 * 256 + x % 256 AS idx,
                  y // 256 * ceil(width / 256)::BIGINT + x // 256 AS patch_no, {_BAND_VALUES}
           FROM composite JOIN boxes USING (area_id)) USING (area_id, patch_no, band)
GROUP BY ALL"""


def export_patch_table(spark: SparkSession, data_dir: str, side: int = 32) -> DataFrame:
    """Write the yearly composite as a table of padded patches with a valid-pixel mask."""
    observations = read_table(spark, data_dir, "observations")
    layout = export.ExportLayout(patch_side=side)
    return export.export_patch_table(
        observations, RUN_DATE, new_scratch_path(spark, "patch-table"), layout
    )


EXPORT_PATCH_TABLE_SQL = f"""
SELECT patch_col, patch_row, {t.format_per_band("list(coalesce({b}, 0)::FLOAT ORDER BY idx) AS {b}")},
       list({t.HAS_ALL_BANDS} ORDER BY idx) AS valid, (count(*) FILTER ({t.HAS_ALL_BANDS}))::INT AS n_valid
FROM (SELECT *, unnest(range(1024)) AS idx
      FROM (SELECT DISTINCT grid_col // 32 AS patch_col, grid_row // 32 AS patch_row FROM {t.COMPOSITE}))
LEFT JOIN {t.COMPOSITE} ON grid_col = patch_col * 32 + idx % 32 AND grid_row = patch_row * 32 + idx // 32
GROUP BY patch_col, patch_row"""


def export_patches_with_margin(
    spark: SparkSession, data_dir: str, side: int = 32, margin: int = 4
) -> DataFrame:
    """Return the composite's NDVI as overlapping patches to avoid edge artifacts in spatial models."""
    composite = clear_composite(
        read_samples(spark, data_dir, RUN_YEAR), bands=(RED, NEAR_INFRARED)
    )
    return patches.ndvi_patches_with_margin(composite, side, margin)


EXPORT_PATCHES_WITH_MARGIN_SQL = f"""
WITH cells AS (SELECT grid_col, grid_row, {t.NDVI} AS v FROM {t.COMPOSITE} WHERE v IS NOT NULL)
SELECT patch_col, patch_row, list(coalesce(v, 0)::FLOAT ORDER BY idx) AS ndvi,
       (count(v) FILTER (grid_col // 32 = patch_col AND grid_row // 32 = patch_row))::INT AS n_core,
       count(v)::INT - n_core AS n_margin
FROM (SELECT *, unnest(range(1600)) AS idx
      FROM (SELECT DISTINCT grid_col // 32 AS patch_col, grid_row // 32 AS patch_row FROM cells))
LEFT JOIN cells ON grid_col = patch_col * 32 + idx % 40 - 4 AND grid_row = patch_row * 32 + idx // 40 - 4
GROUP BY patch_col, patch_row"""


def resume_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only shards whose prediction file is missing, empty or outdated, and report the action per shard."""
    files = read_table(spark, data_dir, "shard_files")
    objects = read_table(spark, data_dir, "run_files")
    report = score.resume_scoring(
        files,
        new_scratch_path(spark, "resume"),
        load_deployed_model(spark, data_dir),
        objects,
    )
    return report.files.filter(F.col("action") != "ignored").select(
        *score.SHARD, "action", *score.COUNTS
    )


def map_exported_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the exported shards, then build each run's georeferenced image from its prediction files and sidecar."""
    files = read_table(spark, data_dir, "shard_files")
    scratch_dir = new_scratch_path(spark, "mapping")
    report = score.score_files(
        files, f"{scratch_dir}/store", load_deployed_model(spark, data_dir)
    )
    images = publish.ImageCollection(spark, f"{scratch_dir}/collection")
    images.upload_files(report.written(), read_table(spark, data_dir, "run_files"))
    return images.read()


def plan_requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate run requests and derive each run's date window, folders and asset ID."""
    return run_requests.plan_runs(read_table(spark, data_dir, "run_requests"))


_REQUESTS = """(
    SELECT request_id, bucket,
           CASE WHEN bucket IS NOT NULL THEN make_timestamp(epoch_us(requested_at))::DATE END AS run_date
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
                 CASE WHEN json_type(document, '$.input') = 'VARCHAR'
                           AND regexp_full_match(document ->> '$.input', '[a-z0-9._-]+')
                      THEN document ->> '$.input' END AS bucket
          FROM run_requests))"""
PLAN_REQUESTED_RUNS_SQL = f"""
SELECT request_id, CASE WHEN bucket IS NULL THEN 'rejected'
                        WHEN request_id > min(request_id) OVER (PARTITION BY bucket, run_date) THEN 'repeat'
                        ELSE 'planned' END AS status,
       run_date, (run_date - INTERVAL 1 YEAR)::DATE AS window_start,
       'store://' || bucket || '/' || run_date AS run_folder, run_date || '/download/image_' AS file_prefix,
       run_folder || '/download/*.tfrecord.gz' AS input_pattern, run_folder || '/predict/' AS output_dir,
       bucket || '/image_predict_' || run_date AS asset_id
FROM {_REQUESTS}"""


def backfill_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the map for each requested run date from its trailing one-year window."""
    run_dates = run_requests.collect_requested_dates(
        read_table(spark, data_dir, "run_requests")
    )
    observations = read_table(spark, data_dir, "observations")
    model = load_deployed_model(spark, data_dir)
    return backfill.backfill(
        observations, run_dates, model, new_scratch_path(spark, "backfill")
    )


_COMPOSITES_BY_DATE = f"""(
    SELECT run_date, grid_col, grid_row, count(*) AS n_clear, {t.BAND_MEDIANS}
    FROM (SELECT DISTINCT run_date FROM {_REQUESTS})
    JOIN {t.SAMPLES} ON acquired >= run_date - INTERVAL 1 YEAR AND acquired < run_date WHERE clear GROUP BY ALL)"""
BACKFILL_LAND_COVER_SQL = f"""
SELECT run_date, grid_col, grid_row, n_clear, prediction, list_max(p) AS confidence
FROM {t.with_predictions(_COMPOSITES_BY_DATE)} WHERE p IS NOT NULL"""


def publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each run with a sidecar and prediction files as a dated asset, and report the status of all runs."""
    return publish.publish_runs(
        read_table(spark, data_dir, "run_files"), new_scratch_path(spark, "catalog")
    )


PUBLISH_RUNS_SQL = f"""
SELECT run_folder, split_part(run_folder, '/', 3) || '/image_predict_' || run_date AS asset_id, run_date AS time_start,
       min(path) FILTER (kind = 'json') AS sidecar, count(*) FILTER (kind = 'output_shard') AS n_files,
       coalesce(sum(size_bytes) FILTER (kind = 'output_shard'), 0)::BIGINT AS n_bytes,
       CASE WHEN sidecar IS NULL THEN 'no_sidecar' WHEN n_files = 0 THEN 'no_predictions' ELSE 'published' END AS status
FROM {t.OBJECTS} WHERE kind != 'stray' GROUP BY run_folder, run_date"""


def expire_old_objects(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Evaluate the retention policy and write listings of expired and retained objects. Nothing is deleted."""
    objects = retention.plan_expiry(
        read_table(spark, data_dir, "run_files"),
        today,
        new_scratch_path(spark, "retention"),
    )
    return objects.select(
        "path", "run_folder", "size_bytes", "age_days", "expired", "breaks_run"
    )


EXPIRE_OLD_OBJECTS_SQL = f"""
SELECT *, expired AND run_folder IS NOT NULL AND NOT bool_and(expired) OVER (PARTITION BY run_folder) AS breaks_run
FROM (SELECT path, run_folder, size_bytes,
             floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(created_at)) / 86400e6)::INT AS age_days,
             age_days >= 365 AS expired
      FROM {t.OBJECTS})"""


def parse_object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bucket listing and parse its paths into a typed file catalog."""
    objects = listing.parse_paths(
        listing.deduplicate_objects(read_table(spark, data_dir, "run_files"))
    )
    return objects.select(
        "path",
        "kind",
        "bucket",
        "run_date",
        "stage",
        "file_name",
        "shard",
        "size_bytes",
    )


PARSE_OBJECT_PATHS_SQL = f"""
SELECT path, kind, CASE WHEN kind != 'stray' THEN pieces[3] END AS bucket, run_date,
       CASE WHEN kind != 'stray' THEN pieces[5] END AS stage, CASE WHEN kind != 'stray' THEN pieces[6] END AS file_name,
       CASE WHEN suffix(kind, 'shard') THEN shard END AS shard, size_bytes
FROM {t.OBJECTS}"""


def read_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's sidecar metadata with the dimensions and geographic extent of its exported image."""
    return sidecars.describe_sidecars(read_table(spark, data_dir, "run_files"))


READ_SIDECARS_SQL = f"""
SELECT run_folder, n_json, sidecar,
       CASE WHEN sidecar IS NULL THEN 'missing' WHEN west IS NULL THEN 'invalid' ELSE 'valid' END AS status,
       patch_size, patches_per_row, total_patches, patches_per_row::BIGINT * patch_size AS width,
       ceil(total_patches / patches_per_row)::BIGINT * patch_size AS height, west, north,
       west + width * pixel_size AS east, north - height * pixel_size AS south
FROM (SELECT run_folder, (count(*) FILTER (kind = 'json'))::INT AS n_json, min(path) FILTER (kind = 'json') AS sidecar
      FROM {t.OBJECTS} WHERE kind != 'stray' GROUP BY ALL)
LEFT JOIN {t.LAYOUTS} USING (run_folder)"""


def reconcile_run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's input shards with its prediction files."""
    return listing.reconcile_shards(read_table(spark, data_dir, "run_files"))


RECONCILE_RUN_SHARDS_SQL = f"""
SELECT run_folder, shard, (count(*) FILTER (kind = 'input_shard'))::INT AS n_inputs,
       (count(*) FILTER (kind = 'output_shard'))::INT AS n_outputs,
       CASE WHEN shard = '' THEN 'no_key' WHEN greatest(n_inputs, n_outputs) > 1 THEN 'collision'
            WHEN n_inputs = 0 THEN 'orphan' WHEN n_outputs = 0 THEN 'missing'
            WHEN arg_max(size_bytes, kind) <= 0 THEN 'empty'
            WHEN arg_max(created_at, kind) < arg_min(created_at, kind) THEN 'outdated' ELSE 'done' END AS status
FROM {t.OBJECTS} WHERE suffix(kind, 'shard') GROUP BY run_folder, shard"""


def time_run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's export duration, scoring duration and scoring throughput for capacity planning."""
    return listing.compute_stage_timings(read_table(spark, data_dir, "run_files"))


TIME_RUN_STAGES_SQL = f"""
WITH stages AS (SELECT run_folder, kind, min(created_at) AS began, sum(size_bytes)::BIGINT AS n_bytes,
                       epoch_us(min(created_at)) AS first_us, epoch_us(max(created_at)) AS last_us
                FROM {t.OBJECTS} GROUP BY ALL)
SELECT run_folder, i.began AS started_at, coalesce(i.n_bytes, 0) AS input_bytes, coalesce(o.n_bytes, 0) AS output_bytes,
       (i.last_us - i.first_us) / 1e6 AS export_seconds,
       CASE WHEN o.last_us > i.last_us THEN (o.last_us - i.last_us) / 1e6 END AS scoring_seconds,
       input_bytes / scoring_seconds AS bytes_per_second
FROM (FROM stages WHERE kind = 'input_shard') i
FULL JOIN (FROM stages WHERE kind = 'output_shard') o USING (run_folder)"""
