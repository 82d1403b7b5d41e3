"""Builders for the small synthetic rows used as test input."""

import json
import math
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.functions.bands import BANDS
from landloom.functions.classes import PROBABILITIES
from landloom.functions.geometry import CELL_DEGREES, EXPORT_REGION
from landloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
# Typical stored band values of bare ground, vegetation and water.
SPECTRA = (
    (1100, 1500, 1900, 2500, 3200, 2700),
    (300, 600, 400, 3800, 1800, 800),
    (500, 450, 300, 150, 80, 50),
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def grid_to_lon_lat(col: float, row: float) -> dict:
    """Convert grid coordinates to ``lon`` and ``lat``. Integer coordinates map to cell centres."""
    return {
        "lon": EXPORT_REGION.west + (col + 0.5) * CELL_DEGREES,
        "lat": EXPORT_REGION.north - (row + 0.5) * CELL_DEGREES,
    }


def observation(
    scene_id: int,
    col: float = 0,
    row: float = 0,
    spectrum: Sequence = SPECTRA[1],
    **overrides,
) -> dict:
    """Build an observation row that defaults to a clear pixel acquired in mid-2024."""
    time_fields = {"acquired": date(2024, 6, 1), "ingested_at": utc(2024, 6, 3)}
    sample = {"scene_id": scene_id, "tile_id": 1, "pixel_qa": 2, "b10": 2900} | dict(
        zip(BANDS, spectrum)
    )
    return sample | time_fields | grid_to_lon_lat(col, row) | overrides


def map_pixel(col: int, row: int, land_class: int | None, year: int = 2020) -> dict:
    """Build a map pixel of the given class, or a nodata pixel if ``land_class`` is None."""
    values = [
        None if land_class is None else 0.8 if class_id == land_class else 0.1
        for class_id in range(3)
    ]
    return {"time_start": date(year, 1, 1), "grid_col": col, "grid_row": row} | dict(
        zip(PROBABILITIES, values)
    )


def random_patch_bands(rng: random.Random, n_pixels: int) -> dict[str, list[float]]:
    """Generate six bands of reflectances exactly representable as float32. About 10% of pixels are fill."""
    spectra = [
        rng.choice(SPECTRA) if rng.random() > 0.1 else (0,) * 6 for _ in range(n_pixels)
    ]
    return {
        band: [
            round(spectrum[band_index] * rng.uniform(0.7, 1.3)) / 8192
            for spectrum in spectra
        ]
        for band_index, band in enumerate(BANDS)
    }


def listing_entry(
    path: str,
    size_bytes: int = 100,
    created_at: datetime = utc(2024, 3, 1),
    body: str | None = None,
) -> dict:
    return {
        "path": path,
        "size_bytes": size_bytes,
        "created_at": created_at,
        "body": body,
    }


def sidecar(run_folder: str, side: int, per_row: int, total: int, **overrides) -> dict:
    """Build the listing row for a sidecar whose image starts at the export grid origin."""
    origin = {
        "originLon": EXPORT_REGION.west,
        "originLat": EXPORT_REGION.north,
        "pixelSize": CELL_DEGREES,
    }
    fields = (
        origin
        | {"patchSize": side, "patchesPerRow": per_row, "totalPatches": total}
        | overrides
    )
    return listing_entry(f"{run_folder}/download/layout.json", body=json.dumps(fields))


def pixel_score(
    run_folder: str,
    key: str,
    probabilities: Sequence | None = (0.2, 0.5, 0.3),
    minute: int = 0,
) -> dict:
    scored_at = utc(2024, 3, 2, 0, minute)
    return {
        "run_folder": run_folder,
        "pixel_key": key,
        "probabilities": probabilities,
        "scored_at": scored_at,
    }


def model_weights(name: str = "deployed", width: int = 8) -> dict:
    """Build network weights that roughly separate the three typical spectra, with noise seeded by ``name``."""
    rng = random.Random(name)

    def random_matrix(n_rows: int, n_columns: int) -> list[list[float]]:
        return [[rng.gauss(0, 0.3) for _ in range(n_columns)] for _ in range(n_rows)]

    hidden = random_matrix(7, width)
    output = random_matrix(width, 3)
    hidden[5][0], hidden[6][1], hidden[6][2] = 8.0, 3.0, -6.0
    for class_id in range(3):
        output[class_id][class_id] = 2.0
    biases = {
        "hidden_bias": random_matrix(1, width)[0],
        "output_bias": random_matrix(1, 3)[0],
    }
    return {
        "model_name": name,
        "hidden_weights": hidden,
        "output_weights": output,
    } | biases


def reference_prediction(weights: dict, bands: Sequence[float]) -> tuple:
    """Compute one pixel's class and three class probabilities without numpy."""
    if not all(map(math.isfinite, bands)) or bands[2] + bands[3] == 0:
        return 0, None, None, None
    features = [*bands, (bands[3] - bands[2]) / (bands[3] + bands[2])]
    hidden = [
        max(0.0, value)
        for value in _dense_layer(
            features, weights["hidden_weights"], weights["hidden_bias"]
        )
    ]
    logits = _dense_layer(hidden, weights["output_weights"], weights["output_bias"])
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return exp_logits.index(max(exp_logits)), *(
        exp_logit / sum(exp_logits) for exp_logit in exp_logits
    )


def _dense_layer(
    inputs: Sequence[float], weights: Sequence[Sequence[float]], biases: Sequence[float]
) -> list[float]:
    return [
        bias + sum(x * row[unit] for x, row in zip(inputs, weights))
        for unit, bias in enumerate(biases)
    ]


def clear_samples_by_cell(
    observations: Iterable[dict],
) -> dict[tuple[int, int], list[dict]]:
    """Deduplicate observations and group the clear ones inside the export region by grid cell."""
    cells, region = defaultdict(list), EXPORT_REGION
    for (_, lon, lat), row in {
        (row["scene_id"], row["lon"], row["lat"]): row for row in observations
    }.items():
        in_region = (
            region.west <= lon <= region.east and region.south <= lat <= region.north
        )
        if in_region and row["pixel_qa"] is not None and not row["pixel_qa"] & 40:
            cell = math.floor((lon - region.west) / CELL_DEGREES), math.floor(
                (region.north - lat) / CELL_DEGREES
            )
            cells[cell].append(row)
    return cells


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def snapshot_file_stats(
    directory: Path, pattern: str = "*"
) -> dict[Path, tuple[int, int]]:
    """Return the inode and mtime of each matching file under ``directory``, so tests can detect rewrites."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob(pattern)
        if path.is_file()
    }
