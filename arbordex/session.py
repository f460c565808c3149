"""Spark session setup and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_SETTING = "spark.arbordex.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_MIN_ROWS_PER_TASK = 20_000
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "arbordex") -> SparkSession.Builder:
    """Return a builder with the library's defaults; the caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Artifact isolation slows code generation, and each job already has its own application.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `values` to the config keys that are not already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Enable the RocksDB state store with changelog checkpointing for new streaming queries.

    Config keys that the caller has already set are not overridden.
    """
    for key, value in _ROCKSDB_STATE_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum table size, in uncompressed bytes, for the library's broadcast hints."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for(df: DataFrame) -> int:
    """Return the number of tasks for iterating over a materialized DataFrame.

    This is `task_count`, reduced for small inputs to avoid idle tasks.
    """
    return min(task_count(df.sparkSession), df.count() // _MIN_ROWS_PER_TASK + 1)
