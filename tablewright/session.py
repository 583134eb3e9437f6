"""SparkSession creation and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse more generated code than fits in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark re-sorts a bucket even when it consists of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving SQL settings configured by the cluster or the caller."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_sql_defaults(spark, {"spark.sql.session.timeZone": "UTC", **SQL_DEFAULTS})
    return spark


def apply_sql_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply defaults for settings that are not already set. Jobs call this on caller-provided sessions."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where executors share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
