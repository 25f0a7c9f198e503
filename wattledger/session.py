"""Spark session tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data may be heavily skewed toward one grid, feed or name.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily data is highly compressible, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Concurrent writers let an upsert write retained rows to their partitions without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep Arrow batches small: each row sent to Python holds an entire file or time series.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # The jobs run many short queries, so compile generated code once and reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("wattledger").config(
        map=DEFAULT_SPARK_CONFIG | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
