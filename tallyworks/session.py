"""SparkSession factories for running the library on a single machine."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local SparkSession. On a cluster, supply your own session; no job depends on these settings."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # AQE would otherwise coalesce shuffles under 1 MB into one partition, leaving the other cores idle.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Jobs overflow the default codegen cache of 100 classes, and evicted classes lose their JIT optimizations.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Capturing the Python call site of every column expression triples plan construction time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyworks")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active or spark-submit session, falling back to a local session that uses all cores."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session(os.cpu_count(), settings={"spark.log.level": "ERROR"})
