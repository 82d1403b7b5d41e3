"""Parse sidecars: the JSON files stored alongside a run's shards that georeference its patches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import paths
from landloom.functions.arithmetic import all_of, is_finite
from landloom.functions.documents import with_json_object
from landloom.operators.listing import is_kind, parse_paths, select_run_objects

# Maps each sidecar JSON field to its data type and output column.
SIDECAR_FIELDS = {
    "originLon": ("double", "west"),
    "originLat": ("double", "north"),
    "pixelSize": ("double", "pixel_size"),
    "patchSize": ("int", "patch_size"),
    "patchesPerRow": ("int", "patches_per_row"),
    "totalPatches": ("int", "total_patches"),
}
LAYOUT_COLUMNS = tuple(column for _, column in SIDECAR_FIELDS.values())

_FINITE_FIELDS = ("originLon", "originLat", "pixelSize")
_POSITIVE_FIELDS = ("pixelSize", "patchSize", "patchesPerRow", "totalPatches")


def select_run_sidecars(listing: DataFrame) -> DataFrame:
    """Select each run's first JSON file by path, if it has one, as a ``sidecar`` struct of path and body."""
    json_files = parse_paths(
        listing.filter(F.col("path").endswith(paths.SIDECAR_SUFFIX))
    ).filter(is_kind("json"))
    return json_files.groupBy("run_folder").agg(
        F.min(F.struct("path", "body")).alias("sidecar")
    )


def parse_run_layouts(listing: DataFrame) -> DataFrame:
    """Return the layout of each run with a valid sidecar."""
    return (
        _with_layout(select_run_sidecars(listing))
        .filter(F.isnotnull("patch_size"))
        .drop("sidecar")
    )


def describe_sidecars(listing: DataFrame) -> DataFrame:
    """Return each run's sidecar status, image dimensions and bounding box."""
    json_file = F.when(is_kind("json"), F.struct("path", "body"))
    json_files = (
        select_run_objects(listing)
        .select("run_folder", json_file.alias("document"))
        .distinct()
    )
    runs = json_files.groupBy("run_folder").agg(
        F.count("document").cast("int").alias("n_json"),
        F.min("document").alias("sidecar"),
    )
    patch_size = F.col("patch_size").cast("bigint")
    patches_per_row = F.col("patches_per_row")
    pixel_size = F.col("pixel_size")
    width = patch_size * patches_per_row
    height = patch_size * F.ceil(F.col("total_patches") / patches_per_row)
    return _with_layout(runs).select(
        "run_folder",
        "n_json",
        F.col("sidecar.path").alias("sidecar"),
        F.when(F.col("n_json") == 0, "missing")
        .when(patch_size.isNull(), "invalid")
        .otherwise("valid")
        .alias("status"),
        "patch_size",
        "patches_per_row",
        "total_patches",
        width.alias("width"),
        height.alias("height"),
        "west",
        "north",
        (F.col("west") + width * pixel_size).alias("east"),
        (F.col("north") - height * pixel_size).alias("south"),
    )


def _with_layout(runs: DataFrame) -> DataFrame:
    """Add the layout columns from each run's ``sidecar`` struct; all are null if the sidecar is invalid."""
    fields_ddl = ", ".join(
        f"{field}: {data_type}" for field, (data_type, _) in SIDECAR_FIELDS.items()
    )
    parsed = F.col("stated")
    is_valid = is_finite(*(parsed[field] for field in _FINITE_FIELDS))
    is_valid &= all_of(parsed[field] > 0 for field in _POSITIVE_FIELDS)
    layout = {
        column: F.when(is_valid, parsed[field])
        for field, (_, column) in SIDECAR_FIELDS.items()
    }
    return (
        with_json_object(runs, "stated", "sidecar.body", fields_ddl)
        .withColumns(layout)
        .drop("stated")
    )
