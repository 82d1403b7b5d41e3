"""Default parameters and shared input loaders for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.dates import ALL_DATES, Period, trailing_year
from landloom.model import DenseModel, load_stored_model
from landloom.operators.composites import clear_composite
from landloom.operators.observations import select_samples
from landloom.operators.surveys import select_labelled_points
from landloom.sources.tables import read_table

RUN_DATE = date(2025, 1, 1)
RUN_YEAR = trailing_year(RUN_DATE)


def read_samples(
    spark: SparkSession, data_dir: str, period: Period = ALL_DATES
) -> DataFrame:
    """Read the observations within ``period`` and the export region, with their grid cell coordinates."""
    return select_samples(read_table(spark, data_dir, "observations"), period)


def build_yearly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the median composite of the run year's clear observations."""
    return clear_composite(read_samples(spark, data_dir, RUN_YEAR))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled field points, with their grid cell coordinates."""
    return select_labelled_points(read_table(spark, data_dir, "field_points"))


def load_deployed_model(spark: SparkSession, data_dir: str) -> DenseModel:
    """Load the production model from the ``model_weights`` table."""
    return load_stored_model(read_table(spark, data_dir, "model_weights"))
