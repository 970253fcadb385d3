"""Spark session configuration. These settings affect only performance, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TABLE_WRITE_CONF = {
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if an aggregation on the join key then needs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Opening a file costs more than writing a few rows to it, so a small batch written to hundreds of
# partition directories should use all cores. By default Spark gives each task at least 1 MB.
PARTITIONED_WRITE_CONF = {
    **TABLE_WRITE_CONF,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Store streaming state on executor disks, and checkpoint only each batch's changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_CONF = {
    **TABLE_WRITE_CONF,
    **LARGE_STATE_CONF,
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``settings`` overriding deployment config. The UI is off by default."""
    conf = {
        "spark.ui.enabled": "false",
        # Capturing each expression's Python call site takes longer than processing a small batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
