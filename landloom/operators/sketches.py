"""Collection-wide summaries from mergeable sketches, for planning runs and checking sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.bands import BANDS, is_clear, to_reflectance
from landloom.functions.dates import month_start
from landloom.operators.observations import SAMPLE_KEY

QUANTILES = {"p02": 0.02, "p50": 0.5, "p98": 0.98}

# 2^15 registers give a standard error of about 0.6%.
_HLL_BITS = 15


def estimate_band_quantiles(
    observations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 2nd, 50th and 98th reflectance percentiles of clear observations per band and month."""
    levels = F.lit(list(QUANTILES.values()))

    def summarize_band(band: str) -> Column:
        estimates = F.percentile_approx(band, levels, round(1 / rank_error))
        return F.struct(
            F.lit(band.upper()).alias("band"),
            F.count(band).alias("n_values"),
            estimates.alias("stored"),
        )

    clear_samples = (
        observations.filter(is_clear())
        .select(*SAMPLE_KEY, month_start(), *BANDS)
        .distinct()
    )
    monthly = clear_samples.groupBy("month_start").agg(
        F.array(*map(summarize_band, BANDS)).alias("bands")
    )
    band_stats = monthly.select("month_start", F.inline("bands")).filter(
        F.col("n_values") > 0
    )
    quantiles = {
        name: to_reflectance(F.get("stored", idx)) for idx, name in enumerate(QUANTILES)
    }
    return band_stats.withColumns(quantiles).drop("stored")


def estimate_clear_coverage(samples: DataFrame, months: int = 12) -> DataFrame:
    """Estimate the distinct count of cells with a clear observation, per month and over the trailing ``months``.

    The samples are scanned once; the trailing count is computed by merging the monthly HyperLogLog sketches.
    """
    cell_key = F.shiftleft("grid_row", 32) + F.col("grid_col")
    monthly = (
        samples.filter(is_clear())
        .groupBy(month_start())
        .agg(F.hll_sketch_agg(cell_key, _HLL_BITS).alias("cells"))
    )
    return (
        monthly.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy(F.add_months("month_start", "age").alias("month_start"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("cells"))).alias(
                "month_cells"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("year_cells"),
        )
        .filter(F.isnotnull("month_cells"))
    )
