"""SparkSession factory with default configuration tuned for the linkrank jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint often, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # IRIs share prefixes and are slow to sort. Prefer a shuffled hash join when one side's partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # A single ranking job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "linkrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure the master and resources through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
