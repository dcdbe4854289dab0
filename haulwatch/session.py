"""SparkSession setup and default configuration for haulwatch jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job exceeds the default cache size of 100 generated classes, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites takes several calls to the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``.

    The library works with any session; these settings do not affect results.
    """
    builder = SparkSession.builder.appName("haulwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
