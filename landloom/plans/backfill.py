"""Backfill maps for multiple historical run dates in one job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.bands import is_scorable
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.model import Model, fingerprint
from landloom.operators.composites import trailing_year_composites
from landloom.operators.observations import select_samples
from landloom.operators.scoring import score_pixels
from landloom.plans.publish import Catalog, as_map_rows, open_map_collection
from landloom.sources.storage import read_json, write_json


def backfill(
    observations: DataFrame,
    run_dates: Sequence[date],
    model: Model,
    output_dir: str,
    region: Region = EXPORT_REGION,
    dates_per_pass: int = 16,
) -> DataFrame:
    """Publish one map of the scorable cells per run date to the collection in ``output_dir``, and return those maps.

    Adjacent dates are batched to share one scan and one shuffle. Each batch is committed separately, including dates
    without imagery. A restart skips a date only if this job produced its current map with the same model and region.
    """
    spark = observations.sparkSession
    config_signature = f"{fingerprint(model)} {region}"
    maps = open_map_collection(spark, output_dir)
    checkpoint_path, versions = f"{maps.folder}/_backfilled.json", maps.versions()
    completed = read_json(checkpoint_path) or {}
    pending = sorted(
        {
            day
            for day in run_dates
            if completed.get(str(day)) != [config_signature, versions.get(str(day))]
        }
    )
    for start in range(0, len(pending), dates_per_pass):
        batch_dates = pending[start : start + dates_per_pass]
        composites = trailing_year_composites(
            select_samples(observations, region=region), batch_dates
        )
        pixels = score_pixels(
            composites.filter(is_scorable()), model
        ).withColumnRenamed("run_date", "time_start")
        replaced_dates = maps.replace(
            as_map_rows(pixels, region), map(str, batch_dates)
        )
        prev_versions, versions = versions, maps.versions()
        Catalog(spark, output_dir).register_maps(
            day
            for day in batch_dates
            if versions[str(day)] or prev_versions.get(str(day))
        )
        completed |= {day: [config_signature, versions[day]] for day in replaced_dates}
        write_json(checkpoint_path, completed)
    land_cover = maps.read(set(map(str, run_dates)))
    return land_cover.select(
        F.col("time_start").alias("run_date"),
        *CELL,
        "n_clear",
        "prediction",
        "confidence",
    )
