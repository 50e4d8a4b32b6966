"""Session settings the jobs are written for.

The jobs run on any session; these settings are what they assume at scale:

- ANSI arithmetic, so a value that overflows its decimal type fails the job instead of turning
  into null (the money helpers rely on it);
- adaptive execution with skew-join splitting and partition coalescing, so broadcast decisions
  use measured sizes and a hot store or product is split at run time;
- co-partitioned joins on a subset of the partitioning keys, so a join on (billnum, material)
  reuses data already hash-partitioned by billnum;
- the RocksDB state store, which keeps large streaming state off the JVM heap;
- zstd-compressed Parquet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configured(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with the recommended settings (explicit settings given later still win)."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder


def session(app_name: str) -> SparkSession:
    """The active session unchanged, or a new one with the recommended settings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return configured(SparkSession.builder.appName(app_name)).getOrCreate()
