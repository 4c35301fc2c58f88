"""SparkSession factory with default settings tuned for this library's jobs."""

from pyspark.sql import SparkSession

# These settings do not affect results; the library works with any SparkSession.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches rerun the same plans, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("topicsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()
