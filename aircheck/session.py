"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. Disabling isolation lets the clones share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch that writes to several tables generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Defaults that apply unless overridden by the cluster configuration or the caller.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON and text cost far more to process than their compressed size suggests, so coalesce less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep the last value of a duplicate JSON key. Otherwise the whole document is treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("aircheck").config(map=builder_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULTS.items():
        if key not in builder_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
