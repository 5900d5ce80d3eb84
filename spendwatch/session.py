"""SparkSession factory with default configuration tuned for spendwatch jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use the JVM's Unicode case mapping to avoid seconds of ICU initialization per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse a few hundred generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("spendwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
