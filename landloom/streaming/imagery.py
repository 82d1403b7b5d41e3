"""Streaming jobs over incoming observations: the current map, ingest metrics, monthly composites and alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landloom.batches import columns_ddl
from landloom.functions.arithmetic import alias_columns
from landloom.functions.bands import (
    BANDS,
    mask_bands,
    has_ndvi,
    is_clear,
    is_scorable,
    ndvi,
    reflectance_columns,
)
from landloom.functions.classes import VEGETATION, map_class
from landloom.functions.dates import Period, month_start, utc_day
from landloom.functions.geometry import (
    CELL,
    CELL_SCHEMA,
    EXPORT_REGION,
    Region,
    grid_block,
)
from landloom.model import Model
from landloom.operators.composites import compute_band_medians, recency_sort_keys
from landloom.operators.observations import (
    SAMPLE_KEY,
    SAMPLE_KEY_SCHEMA,
    select_samples,
)
from landloom.operators.scoring import score_pixels
from landloom.sources.storage import materialize
from landloom.sources.tables import rebalance_by
from landloom.sources.versioned import VersionedTable, open_grid_table
from landloom.streaming.runner import Ledger, Revisions, key_range, start_stream


class LatestLandCover:
    """Maintains a map of each cell's class based on its latest clear observation.

    The query is stateless. Each micro-batch scores its latest observation per cell and merges the results into the
    affected map blocks, keeping the latest record for each cell.
    """

    _SHOWN = ("scene_id", "acquired", "ndvi", "prediction", "confidence")

    def __init__(
        self, spark: SparkSession, folder: str, region: Region = EXPORT_REGION
    ) -> None:
        self._folder, self._region = folder, region
        value_schema = f"{SAMPLE_KEY_SCHEMA}, acquired date, ndvi double, prediction bigint, confidence double"
        self._map = open_grid_table(spark, f"{folder}/current_map", value_schema)

    def start(
        self, observations_df: DataFrame, model: Model, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over the observations."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            scored_df = score_pixels(
                self._newest(batch_df).withColumns(
                    {"ndvi": ndvi()} | reflectance_columns()
                ),
                model,
            )
            self._map.merge(
                scored_df,
                lambda old_df, new_df: self._newest(old_df.unionByName(new_df)),
            )

        valid_df = select_samples(observations_df, region=self._region).filter(
            is_clear() & is_scorable()
        )
        stream_df = valid_df.select(*CELL, *SAMPLE_KEY, "acquired", *BANDS)
        return start_stream(
            stream_df.writeStream.foreachBatch(process_batch), self._folder, interval
        )

    def current(self) -> DataFrame:
        """Return the current snapshot of the map."""
        return self._map.read().select(*CELL, *self._SHOWN)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(df.drop(*CELL).columns), F.struct(*recency_sort_keys())
        )
        return df.groupBy(*CELL).agg(latest.alias("newest")).select(*CELL, "newest.*")


class IngestMonitor:
    """Tracks total, distinct, clear and late sample counts by tile and ingestion week.

    Each micro-batch looks up only its own sample keys in the history and stores its increments to the weekly counts.
    """

    _KEYS = ("tile_id", "week_start")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_days: int = 30
    ) -> None:
        self._folder = folder
        self._late_after_days = late_after_days
        key_schema = "tile_id bigint, week_start date"
        self._seen = Ledger(
            spark, f"{folder}/seen", SAMPLE_KEY_SCHEMA, F.trunc("week_start", "month")
        )
        metrics_schema = f"{key_schema}, n_rows bigint, n_distinct bigint, n_clear bigint, n_late bigint"
        self._increments = Ledger(
            spark, f"{folder}/increments", metrics_schema, F.year("week_start")
        )
        self.weekly = VersionedTable(
            spark, f"{folder}/weekly", metrics_schema, F.year("week_start")
        )

    def start(
        self, observations_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over the observations."""
        ingest_date = utc_day("ingested_at")
        stream_df = observations_df.select(
            "tile_id",
            F.trunc(ingest_date, "week").alias("week_start"),
            *SAMPLE_KEY,
            is_clear().alias("clear"),
            (F.datediff(ingest_date, "acquired") > self._late_after_days).alias("late"),
        )
        return start_stream(
            stream_df.writeStream.foreachBatch(self._update), self._folder, interval
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self._seen.history(batch_df, SAMPLE_KEY).filter(
            F.col("batch") < batch_id
        )
        samples_df = materialize(
            batch_df.groupBy(batch_df.columns)
            .count()
            .join(history_df, list(SAMPLE_KEY), "left")
        )
        is_new = F.isnull("batch")
        metrics = {
            "n_rows": F.sum("count"),
            "n_distinct": F.count_if(is_new),
            "n_clear": F.count_if(is_new & F.col("clear")),
            "n_late": F.count_if(is_new & F.col("late")),
        }
        self._seen.append(
            samples_df.filter(is_new).sortWithinPartitions("scene_id"), batch_id
        )
        self._increments.append(
            samples_df.groupBy(*self._KEYS).agg(*alias_columns(metrics)), batch_id
        )
        weekly_groups = self._increments.history(samples_df, self._KEYS).groupBy(
            *self._KEYS
        )
        self.weekly.upsert(
            weekly_groups.agg(*(F.sum(name).alias(name) for name in metrics)),
            self._KEYS,
        )


class MonthlyComposites:
    """Maintains monthly median composites of the samples ingested before each month's cutoff.

    The cutoff is the start of ``closing_day`` of the following month. Lateness is based on ``ingested_at``,
    never on processing time. Each micro-batch appends its samples, along with recomputed composites
    for only the affected cells and months.
    """

    _KEYS = (*CELL, "month_start")
    _BLOCK_SIDE = 16_384

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        closing_day: int = 15,
        region: Region = EXPORT_REGION,
    ) -> None:
        self._folder = folder
        self._closing_day = closing_day
        self._region = region
        partition_key = F.concat_ws(
            "_", F.col("month_start").cast("string"), grid_block(self._BLOCK_SIDE)
        )
        sample_schema = f"{CELL_SCHEMA}, month_start date, {SAMPLE_KEY_SCHEMA}, {columns_ddl('int', *BANDS)}"
        self._seen = Ledger(
            spark, f"{folder}/seen", f"{sample_schema}, late boolean", partition_key
        )
        late_schema = f"{CELL_SCHEMA}, month_start date, {columns_ddl('int', *BANDS)}, acquired date, ingested_at timestamp"
        self.late = Revisions(
            spark,
            f"{folder}/late",
            SAMPLE_KEY_SCHEMA,
            late_schema,
            F.col("month_start"),
        )
        key_schema = f"{CELL_SCHEMA}, month_start date"
        value_schema = f"n_used bigint, n_late bigint, {columns_ddl('double', *BANDS)}"
        self.composites = Revisions(
            spark,
            f"{folder}/composites",
            key_schema,
            value_schema,
            F.col("month_start"),
        )

    def start(
        self, observations_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over the observations."""
        clear_df = select_samples(observations_df, region=self._region).filter(
            is_clear()
        )
        is_late = utc_day("ingested_at") >= F.date_add(
            F.last_day("acquired"), self._closing_day
        )
        stream_df = clear_df.select(
            *CELL,
            month_start(),
            *SAMPLE_KEY,
            *BANDS,
            "acquired",
            "ingested_at",
            is_late.alias("late"),
        )
        return start_stream(
            stream_df.writeStream.foreachBatch(self._update), self._folder, interval
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_df, batch_id)
        history_df = self._seen.batch_history(batch_id, self._KEYS)
        is_late = F.col("late")
        medians_df = compute_band_medians(
            history_df,
            {"n_used": ~is_late, "n_late": is_late},
            mask_bands(~is_late),
            by=["month_start"],
        )
        self.composites.append(rebalance_by(medians_df, "month_start"), batch_id)
        self.late.append(batch_df.filter(is_late), batch_id)


class VegetationLossAlerts:
    """Maintains alerts for vegetation cells with low NDVI on ``n_days`` consecutive observed days.

    A late-arriving scene can create, shift or retract an alert, so each cell's daily maximum NDVI is stored
    and its alert is recomputed whenever a micro-batch contains that cell.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        low_ndvi: float = 0.25,
        n_days: int = 3,
        region: Region = EXPORT_REGION,
    ) -> None:
        self._folder = folder
        self._low_ndvi = low_ndvi
        self._n_days = n_days
        self._region = region
        self._days = Ledger(
            spark,
            f"{folder}/seen_days",
            f"{CELL_SCHEMA}, acquired date, ndvi double",
            grid_block(),
        )
        alert_schema = "first_low date, alert_day date, max_ndvi double"
        self.alerts = Revisions(
            spark, f"{folder}/alerts", CELL_SCHEMA, alert_schema, grid_block()
        )

    def start(
        self,
        observations_df: DataFrame,
        map_df: DataFrame,
        map_date: date,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start monitoring the cells mapped as vegetation on ``map_date``, using observations from that date on."""
        vegetation_df = map_df.filter(
            (F.col("time_start") == F.lit(map_date)) & (map_class() == VEGETATION)
        ).select(*CELL)

        def compute_daily_max_ndvi(df: DataFrame) -> DataFrame:
            return df.groupBy(*CELL, "acquired").agg(F.max("ndvi").alias("ndvi"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            daily_df = materialize(
                compute_daily_max_ndvi(batch_df).join(
                    vegetation_df.filter(key_range(batch_df, CELL)), list(CELL), "semi"
                )
            )
            self._days.append(daily_df, batch_id)
            losses_df = self._earliest_losses(
                compute_daily_max_ndvi(self._days.history(daily_df, CELL))
            )
            # A cell whose alert no longer applies gets a tombstone (a row of nulls), which retracts the alert.
            alerted_df = (
                self.alerts.history(daily_df, CELL)
                .filter(F.col("batch") < batch_id)
                .select(*CELL)
                .distinct()
            )
            self.alerts.append(
                materialize(losses_df.join(alerted_df, list(CELL), "full")), batch_id
            )

        samples_df = select_samples(
            observations_df, Period(start=map_date), self._region
        ).filter(is_clear() & has_ndvi())
        stream_df = samples_df.select(*CELL, "acquired", ndvi().alias("ndvi"))
        return start_stream(
            stream_df.writeStream.foreachBatch(process_batch), self._folder, interval
        )

    def _earliest_losses(self, daily_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*CELL).orderBy("acquired")
        n_preceding = self._n_days - 1
        rolling_df = daily_df.select(
            *CELL,
            F.lag("acquired", n_preceding).over(window).alias("first_low"),
            "acquired",
            F.max("ndvi")
            .over(window.rowsBetween(-n_preceding, Window.currentRow))
            .alias("peak"),
        )
        losses_df = rolling_df.filter(
            F.isnotnull("first_low") & (F.col("peak") < self._low_ndvi)
        )
        return losses_df.groupBy(*CELL).agg(
            F.min("first_low").alias("first_low"),
            F.min("acquired").alias("alert_day"),
            F.min_by("peak", "acquired").alias("max_ndvi"),
        )
