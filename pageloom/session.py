"""Spark session builders with the configuration that these jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session() -> SparkSession:
    """Return a session for `spark-submit`; master, memory and shuffle partitions come from the deployment."""
    return SparkSession.builder.appName("pageloom").config(map=SETTINGS).getOrCreate()


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Return a local-mode session for tests and development."""
    return (
        SparkSession.builder.appName("pageloom")
        .master(f"local[{cores}]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            shuffle_partitions,
        )
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
