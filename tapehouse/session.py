"""SparkSession setup shared by the CLI, tests and scheduled jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and cleanup; results do not depend on them.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The largest top-N limit is 2,000 rows; rank filters up to it are applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # Unlike the default INT96, microsecond timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, data volumes are small and file listing is fast.
LOCAL_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    app_name: str = "tapehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SPARK_CONFIG)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the actions that run inside the block.

    With concurrent threads, only a thread that changed the value restores it.
    """
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
