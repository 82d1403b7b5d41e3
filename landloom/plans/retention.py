"""Apply the retention policy to an object listing. The job only reports expired objects; it deletes nothing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.operators.listing import RETENTION_DAYS, flag_expired_objects
from landloom.sources.tables import write_splits


def plan_expiry(
    listing: DataFrame, today: date, folder: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Store the objects to delete as ``folder/objects/fate=delete`` and the remaining listing as ``fate=keep``."""
    objects = flag_expired_objects(listing, today, retention_days)
    retention_action = F.when(F.col("expired"), "delete").otherwise("keep")
    return write_splits(
        objects.withColumn("fate", retention_action), folder, "objects", "fate"
    )
