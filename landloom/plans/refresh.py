"""Incrementally refresh a stored composite with late-arriving scenes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.batches import columns_ddl
from landloom.functions.bands import BANDS, is_clear
from landloom.functions.dates import trailing_year, utc_midnight
from landloom.functions.geometry import CELL, EXPORT_REGION, Region
from landloom.operators.composites import compute_band_medians
from landloom.operators.observations import select_samples
from landloom.sources.versioned import open_grid_table


class StoredComposite:
    """The stored composite for one run date, with per-cell counts of on-time and late-arriving samples."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date,
        region: Region = EXPORT_REGION,
    ) -> None:
        value_schema = f"n_early bigint, n_late bigint, {columns_ddl('double', *BANDS)}"
        self.table = open_grid_table(
            spark, f"{folder}/composite-{run_date}", value_schema
        )
        self._run_date, self._region = run_date, region
        self._is_late = F.col("ingested_at") >= utc_midnight(run_date)

    def build(self, observations: DataFrame) -> None:
        """Build and store the composite from samples ingested before the run date."""
        on_time_samples = self._samples(observations).filter(~self._is_late)
        self.table.replace(self._medians(on_time_samples), self.table.versions())

    def refresh(self, observations: DataFrame) -> None:
        """Recompute the cells affected by late-arriving samples and upsert those that changed.

        A median cannot be updated incrementally, so these cells are recomputed from all their samples.
        """
        samples = self._samples(observations)
        affected_cells = samples.filter(self._is_late).select(*CELL).distinct()
        recomputed = self._medians(samples, only=affected_cells)
        previously_refreshed = self.table.read().filter(F.col("n_late") > 0)
        self.table.upsert(
            recomputed.join(previously_refreshed, [*CELL, "n_early", "n_late"], "anti"),
            CELL,
        )

    def read(self) -> DataFrame:
        """Read the current composite with each cell's refresh ``action``: kept, inserted or updated."""
        action = (
            F.when(F.col("n_late") == 0, "kept")
            .when(F.col("n_early") == 0, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *CELL, "n_early", "n_late", action.alias("action"), *BANDS
        )

    def _samples(self, observations: DataFrame) -> DataFrame:
        return select_samples(
            observations, trailing_year(self._run_date), self._region
        ).filter(is_clear())

    def _medians(self, samples: DataFrame, only: DataFrame | None = None) -> DataFrame:
        count_conditions = {"n_early": ~self._is_late, "n_late": self._is_late}
        return compute_band_medians(
            samples, count_conditions, {band: F.col(band) for band in BANDS}, only=only
        )
