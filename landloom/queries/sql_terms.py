"""DuckDB SQL fragments shared across queries.

The logic is deliberately reimplemented rather than imported, so a bug in either version shows up as a mismatch.
"""

WEST = "-122.6465380286344e0"
EAST = "-119.4605028723844e0"
SOUTH = "37.24966450365536e0"
NORTH = "39.04658449307978e0"
GRID_STEP = "0.0002695e0"

IN_REGION = f"lon BETWEEN {WEST} AND {EAST} AND lat BETWEEN {SOUTH} AND {NORTH}"
CELL_COORDS = f"floor((lon - {WEST}) / {GRID_STEP})::BIGINT AS grid_col, floor(({NORTH} - lat) / {GRID_STEP})::BIGINT AS grid_row"
CENTRE_LON = f"({WEST} + (grid_col + 0.5e0) * {GRID_STEP})"
CENTRE_LAT = f"({NORTH} - (grid_row + 0.5e0) * {GRID_STEP})"
IS_CLEAR = "coalesce(pixel_qa & 40 = 0, false)"
NDVI = "(b5::DOUBLE - b4) / nullif(b5::DOUBLE + b4, 0)"
MONTH = "date_trunc('month', acquired)::DATE"
ARRIVAL_DAY = "make_timestamp(epoch_us(ingested_at))::DATE"
PARTITION_BY_CELL = "PARTITION BY grid_col, grid_row"


def format_per_band(template: str, separator: str = ", ") -> str:
    """Format the template with each band name as ``{b}`` and join the results."""
    return separator.join(
        template.format(b=f"b{band_number}") for band_number in range(2, 8)
    )


def argmax_class(bare: str, vegetation: str, water: str) -> str:
    """Build SQL for the zero-based argmax of three class values. Ties resolve to the lowest index."""
    return f"(list_position([{bare}, {vegetation}, {water}], greatest({bare}, {vegetation}, {water})) - 1)"


HAS_ALL_BANDS = format_per_band("{b} IS NOT NULL", " AND ")
IS_SCORABLE = f"coalesce({format_per_band('isfinite({b})', ' AND ')} AND b4::DOUBLE + b5 != 0, false)"
SCALED_BANDS = format_per_band("{b} / 1e4 AS {b}")
BAND_MEDIANS = format_per_band("median({b}::DOUBLE) / 1e4 AS {b}")

SAMPLES = f"(SELECT DISTINCT *, {CELL_COORDS}, {IS_CLEAR} AS clear FROM observations WHERE {IN_REGION})"
CLEAR_2024 = f"(SELECT * FROM {SAMPLES} WHERE clear AND year(acquired) = 2024)"
COMPOSITE = f"(SELECT grid_col, grid_row, count(*) AS n_clear, {BAND_MEDIANS} FROM {CLEAR_2024} GROUP BY ALL)"
POINTS = f"(SELECT *, {CELL_COORDS} FROM field_points WHERE {IN_REGION} AND land_class IN (0, 1, 2))"

PIXELS = f"""(
    SELECT *, CASE WHEN isfinite(bare_prob) AND isfinite(veg_prob) AND isfinite(water_prob)
                   THEN {argmax_class("bare_prob", "veg_prob", "water_prob")} END AS class
    FROM map_pixels)"""
CLASSIFIED_PIXELS = f"(SELECT * FROM {PIXELS} WHERE class IS NOT NULL)"

SHARD_KEY = "split_part(split_part(split_part(path, '/', -1), '_', -1), '.', 1)"


def with_path_parts(relation: str) -> str:
    """Build a subquery that parses ``path`` into ``kind``, ``run_folder``, ``run_date``, ``shard`` and ``pieces``."""
    return f"""(
    SELECT *, CASE WHEN run_date IS NULL THEN 'stray'
                   WHEN pieces[5] = 'download' AND suffix(path, '.tfrecord.gz') THEN 'input_shard'
                   WHEN pieces[5] = 'download' AND suffix(path, '.json') THEN 'json'
                   WHEN pieces[5] = 'predict' AND suffix(path, '.tfrecord') THEN 'output_shard'
                   ELSE 'other' END AS kind,
           'store://' || pieces[3] || '/' || run_date AS run_folder, {SHARD_KEY} AS shard
    FROM (SELECT *, string_split(path, '/') AS pieces,
                 CASE WHEN regexp_full_match(path, 'store://[^/]+/\\d{{4}}-\\d\\d-\\d\\d/(download|predict)/[^/]+')
                           AND split_part(path, '/', 4) >= '0001'
                      THEN try_cast(split_part(path, '/', 4) AS DATE) END AS run_date
          FROM {relation}))"""


OBJECTS = with_path_parts("(SELECT DISTINCT * FROM run_files)")
SIDECARS = f"""(
    SELECT run_folder, path, CASE WHEN json_valid(body) THEN body END AS body FROM {OBJECTS} WHERE kind = 'json'
    QUALIFY row_number() OVER (PARTITION BY run_folder ORDER BY path) = 1)"""


def _json_field(name: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"CASE WHEN json_type(body, '$.{name}') IN ({json_types}) THEN try_cast(body ->> '$.{name}' AS {sql_type}) END"


LAYOUTS = f"""(
    SELECT * FROM (
        SELECT run_folder, {_json_field("originLon", "DOUBLE")} AS west, {_json_field("originLat", "DOUBLE")} AS north,
               {_json_field("pixelSize", "DOUBLE")} AS pixel_size, {_json_field("patchSize", "INT")} AS patch_size,
               {_json_field("patchesPerRow", "INT")} AS patches_per_row, {_json_field("totalPatches", "INT")} AS total_patches
        FROM {SIDECARS})
    WHERE isfinite(west) AND isfinite(north) AND isfinite(pixel_size)
      AND pixel_size > 0 AND patch_size > 0 AND patches_per_row > 0 AND total_patches > 0)"""
LAYOUT_POSITION = """
    (n % patches_per_row) * patch_size + idx % patch_size AS x,
    (n // patches_per_row) * patch_size + idx // patch_size AS y,
    west + (x + 0.5e0) * pixel_size AS lon, north - (y + 0.5e0) * pixel_size AS lat"""

IS_VALID_PATCH = "len(b2) > 0 AND " + format_per_band(
    "len({b}) = len(b2) AND list_count({b}) = len(b2)", " AND "
)
PATCHES = "(SELECT DISTINCT ON (path, end_offset) * FROM band_patches)"
UNNESTED_BANDS = f"(generate_subscripts(b2, 1) - 1)::INT AS idx, {format_per_band('unnest({b}) AS {b}')}"
PATCH_PIXELS = (
    f"(SELECT path, end_offset, {UNNESTED_BANDS} FROM {PATCHES} WHERE {IS_VALID_PATCH})"
)

SCORES = f"""(
    SELECT run_folder, pixel_key, scored_at, status,
           CASE WHEN status != 'bad_key' THEN split_part(pixel_key, ',', 1) END AS shard,
           CASE WHEN status != 'bad_key' THEN split_part(pixel_key, ',', 2)::BIGINT END AS end_offset,
           CASE WHEN status != 'bad_key' THEN split_part(pixel_key, ',', 3)::INT END AS idx,
           (CASE status WHEN 'ok' THEN {argmax_class("p[1]", "p[2]", "p[3]")} WHEN 'blank' THEN 0 END)::BIGINT
               AS prediction,
           CASE status WHEN 'ok' THEN p[1]::FLOAT END AS bare_prob,
           CASE status WHEN 'ok' THEN p[2]::FLOAT END AS veg_prob,
           CASE status WHEN 'ok' THEN p[3]::FLOAT END AS water_prob
    FROM (SELECT DISTINCT *, probabilities AS p, CASE
              WHEN NOT regexp_full_match(pixel_key, '\\d+,(0|[1-9]\\d{{0,17}}),(0|[1-9]\\d{{0,8}})') THEN 'bad_key'
              WHEN p IS NULL OR len(p) != 3 OR list_count(p) != 3 THEN 'bad_probabilities'
              WHEN isfinite(p[1]) AND isfinite(p[2]) AND isfinite(p[3]) THEN 'ok' ELSE 'blank' END AS status
          FROM pixel_scores))"""
WELL_FORMED_SCORES = f"(SELECT * FROM {SCORES} WHERE status IN ('ok', 'blank'))"


def with_predictions(pixels: str, model_filter: str = "model_name = 'deployed'") -> str:
    """Build a subquery that adds probabilities ``p`` (null unless scorable) and ``prediction`` to reflectance rows."""
    weighted_sum = " + ".join(f"f[{i}] * hidden_weights[{i}][j]" for i in range(1, 8))
    return f"""(
    WITH features AS (SELECT *, CASE WHEN {IS_SCORABLE} THEN [{format_per_band("{b}::DOUBLE")}, {NDVI}] END AS f FROM {pixels}),
    hidden AS (SELECT *, list_transform(hidden_bias, lambda bias, j: greatest(0, bias + {weighted_sum})) AS h
               FROM features JOIN model_weights ON {model_filter}),
    logits AS (SELECT *, list_transform(output_bias, lambda bias, k:
                   bias + list_dot_product(h, list_transform(output_weights, lambda w: w[k]))) AS z FROM hidden),
    odds AS (SELECT *, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM logits)
    SELECT * EXCLUDE (f, h, z, e, hidden_weights, hidden_bias, output_weights, output_bias),
           CASE WHEN f IS NOT NULL THEN list_transform(e, lambda v: v / list_sum(e)) END AS p,
           coalesce({argmax_class("p[1]", "p[2]", "p[3]")}, 0)::BIGINT AS prediction
    FROM odds)"""


def join_containing_areas(points: str) -> str:
    """Build a point-in-polygon join on ``lon`` and ``lat`` that returns each row once per containing area."""
    return f"""(
    WITH positions AS (FROM {points}),
    rings AS (SELECT area_id, unnest(rings) AS ring FROM export_areas),
    edges AS (SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
              WHERE list_bool_and(list_transform(ring, lambda v: coalesce(isfinite(v.lon + v.lat), false)))),
    inside AS (SELECT area_id, p.lon, p.lat FROM (SELECT DISTINCT lon, lat FROM positions) p
               JOIN edges ON p.lat >= least(a.lat, b.lat) AND p.lat < greatest(a.lat, b.lat)
               WHERE a.lon + (p.lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) > p.lon
               GROUP BY ALL HAVING count(*) % 2 = 1)
    SELECT * FROM positions JOIN inside USING (lon, lat))"""
