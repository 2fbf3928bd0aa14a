"""A Spark session configured for these jobs on a cluster.

The jobs run on any session; these settings are the ones they are designed
around. Adaptive execution re-plans joins from runtime sizes (broadcasting a
dimension only when it is small, splitting skewed join and rebalance
partitions), coalesces small shuffle partitions, and the RocksDB state store
keeps streaming state off the JVM heap. Values passed in ``settings`` win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Batch jobs run without the web UI; pass it in ``settings`` to turn it on.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "sightline",
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the cluster settings above.

    The checkpoint folder (shared work folder of the jobs) comes from the
    cluster's ``spark.checkpoint.dir``; pass it in ``settings`` to set one.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
