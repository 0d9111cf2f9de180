"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and streaming micro-batches run many short jobs, so reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("carelake").config(map=SPARK_CONFIG)
