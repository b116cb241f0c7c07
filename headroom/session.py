"""A Spark session configured for the forecast jobs.

Adaptive execution re-plans joins from measured sizes (broadcasting a side
only when it is small, splitting skewed partitions) and coalesces small
shuffle partitions; the session time zone is UTC because every timestamp in
the feeds is UTC; streaming state lives in RocksDB. On a cluster, pass the
master and sizing through ``spark-submit``; settings given in ``conf`` win
over these defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state kept off-heap in RocksDB, so large state does not load the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "headroom", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above (caller's ``conf`` wins)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
