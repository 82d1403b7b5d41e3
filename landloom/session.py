"""SparkSession factory with the recommended settings for landloom jobs."""

from pyspark.sql import SparkSession

# These settings do not affect results; the library also runs on a session with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cap file listing parallelism: by default, Spark launches one task per file or partition, up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("landloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
