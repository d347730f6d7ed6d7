"""SparkSession setup for the CLI and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static configs that can only be set at session startup. They do not affect results.
STARTUP_DEFAULTS = {
    # Spark caches only 100 generated classes by default, so long jobs keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only improve performance or readability. They do not affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets identical stages of an iterative job reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, preferring `overrides` and `spark-submit` to `SESSION_DEFAULTS`.

    A new session uses `STARTUP_DEFAULTS` and disables the Spark UI, unless changed by `overrides`.
    """
    startup_conf = {} if SparkSession.getActiveSession() else STARTUP_DEFAULTS
    overrides = {"spark.ui.enabled": "false", **startup_conf, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("casetrail").config(map=overrides).getOrCreate()
    )
    submit_conf = SparkConf()
    for key, value in SESSION_DEFAULTS.items():
        if key not in overrides and not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
