"""Spark session setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from presslake.sources.scratch import shared_folder

# These are fixed once Spark has started, so only ``config_overrides`` can change them.
STARTUP_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def open_session(
    app_name: str, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration takes precedence over ``RUNTIME_DEFAULTS``."""
    session_config = {**STARTUP_DEFAULTS, **(config_overrides or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=session_config).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RUNTIME_DEFAULTS.items():
        if key not in session_config and not spark_conf.contains(key):
            spark.conf.set(key, value)
    # Fail fast if the cluster has no shared directory, rather than hours into a job.
    shared_folder(spark)
    return spark
