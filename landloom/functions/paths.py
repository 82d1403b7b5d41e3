"""Column expressions for parsing and building run object paths.

A run object's path is ``store://BUCKET/DATE/STAGE/NAME``, where STAGE is ``download`` for exported
imagery and ``predict`` for model output. Any other path is classified as ``stray``. An object's location
is its file system path, ``ROOT/BUCKET/DATE/STAGE/NAME``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming conventions for a run's folders, files and asset.
SCHEME = "store://"
INPUT_STAGE, OUTPUT_STAGE = "download", "predict"
INPUT_PREFIX = "image_"
INPUT_SUFFIX = ".tfrecord.gz"
OUTPUT_SUFFIX = ".tfrecord"
SIDECAR_SUFFIX = ".json"
ASSET_PREFIX = "image_predict_"
SHARD_DIGITS = 5

_MAX_FILE_NAME_LENGTH = 255
_RUN_OBJECT_PATTERN = (
    rf"\A{SCHEME}[^/]+/(?!0000)\d{{4}}-\d\d-\d\d/({INPUT_STAGE}|{OUTPUT_STAGE})/[^/]+\z"
)
# Applied after URL encoding to restore slashes and escape anything that looks like a glob or a hidden file.
_PATH_ENCODING_REPLACEMENTS = (
    ("%2F", "/"),
    ("+", "%20"),
    ("*", "%2A"),
    ("/.", "/%2E"),
    ("/_", "/%5F"),
)


def _path_segment(path_col: str, position: int) -> Column:
    return F.substring_index(F.substring_index(path_col, "/", position), "/", -1)


def bucket(path_col: str = "path") -> Column:
    """Extract BUCKET from a run object or run folder path."""
    return _path_segment(path_col, 3)


def run_date(path_col: str = "path") -> Column:
    """Extract DATE from a run object or run folder path; null if it is not a valid date."""
    return _path_segment(path_col, 4).try_cast("date")


def stage() -> Column:
    """Extract STAGE from a run object path."""
    return _path_segment("path", 5)


def file_name() -> Column:
    """Extract the last segment of any path."""
    return F.substring_index("path", "/", -1)


def run_folder() -> Column:
    """Extract the ``store://BUCKET/DATE`` prefix from a run object path."""
    return F.substring_index("path", "/", 4)


def shard_key() -> Column:
    """Extract the shard key between the file name's last underscore and the next dot; it may be empty."""
    return F.substring_index(F.substring_index(file_name(), "_", -1), ".", 1)


def run_and_shard() -> dict[str, Column]:
    """Derive the ``run_folder`` and ``shard`` columns from a shard's path."""
    return {"run_folder": run_folder(), "shard": shard_key()}


def patch_key() -> Column:
    """Build the ``SHARD,END_OFFSET`` key used to restore record order within a run."""
    return F.concat(shard_key(), F.lit(","), F.col("end_offset").cast("string"))


def is_run_object(path_col: str = "path") -> Column:
    """True if the path matches the run object pattern and has a valid date."""
    return F.col(path_col).rlike(_RUN_OBJECT_PATTERN) & run_date(path_col).isNotNull()


def _matches_stage_and_suffix(stage_name: str, suffix: str) -> Column:
    return F.col("path").endswith(suffix) & (stage() == stage_name)


def is_input_shard() -> Column:
    """True for a run's exported record files."""
    return _matches_stage_and_suffix(INPUT_STAGE, INPUT_SUFFIX) & is_run_object()


def object_kind() -> Column:
    """Classify the path as ``stray``, ``input_shard``, ``json``, ``output_shard`` or ``other``."""
    return (
        F.when(~is_run_object(), "stray")
        .when(_matches_stage_and_suffix(INPUT_STAGE, INPUT_SUFFIX), "input_shard")
        .when(_matches_stage_and_suffix(INPUT_STAGE, SIDECAR_SUFFIX), "json")
        .when(_matches_stage_and_suffix(OUTPUT_STAGE, OUTPUT_SUFFIX), "output_shard")
        .otherwise("other")
    )


def input_shard_path(shard_col: str = "shard") -> Column:
    """Build the path of a shard's exported patches under the row's ``run_folder``."""
    return F.concat(
        "run_folder",
        F.lit(f"/{INPUT_STAGE}/{INPUT_PREFIX}"),
        shard_col,
        F.lit(INPUT_SUFFIX),
    )


def output_shard_path() -> Column:
    """Build the prediction file path from the row's ``run_folder`` and ``shard``."""
    return F.concat(
        "run_folder", F.lit(f"/{OUTPUT_STAGE}/"), "shard", F.lit(OUTPUT_SUFFIX)
    )


def asset_id() -> Column:
    """Build the asset id under which the row's ``run_folder`` is published."""
    return F.concat(
        bucket("run_folder"), F.lit(f"/{ASSET_PREFIX}"), _path_segment("run_folder", 4)
    )


def relative_location(path_col: str = "path", is_gzip: bool = False) -> Column:
    """Return an object's location relative to a root folder. Distinct paths never collide or escape the root.

    A run object keeps its four segments, percent-encoded where a file system would misinterpret or hide them.
    Unrecognised paths, and names too long for a file system, are stored under a hash of the path. The same applies
    when ``is_gzip`` is set and the name has no ``.gz`` suffix, because readers infer compression from the extension.
    """
    # Keep the scheme's last slash for now, so the bucket is encoded like the other segments.
    encoded = F.url_encode(F.substr(path_col, F.lit(len(SCHEME))))
    for old, new in _PATH_ENCODING_REPLACEMENTS:
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    has_gz_suffix = F.col(path_col).endswith(".gz")
    too_long = encoded.rlike(f"/[^/]{{{_MAX_FILE_NAME_LENGTH + 1}}}")
    preserve_name = (
        is_run_object(path_col) & ~too_long & (has_gz_suffix | (not is_gzip))
    )
    hashed = F.concat(
        F.lit("unfiled/by/path/"),
        F.sha2(path_col, 256),
        F.when(has_gz_suffix | is_gzip, ".gz").otherwise(""),
    )
    return F.when(preserve_name, F.substr(encoded, F.lit(2))).otherwise(hashed)


def object_path(location_col: str = "location") -> Column:
    """Rebuild a run object's ``store://`` path from the last four segments of its location."""
    relative_path = F.substring_index(location_col, "/", -4)
    decoded = F.try_url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit(SCHEME), F.coalesce(decoded, relative_path))
