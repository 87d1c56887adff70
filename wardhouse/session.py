"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import wardhouse

# These settings affect correctness, so they are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # An object with duplicate keys is still well-formed JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults for this workload, applied only where the cluster has not set a value.
DEFAULT_SETTINGS = {
    # Bundles compress about 10x and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "262144",
    # A default-sized split holds over 1 GB of JSON, and straggler tasks that large leave the cluster idle for minutes.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A single bundle can be several megabytes, and a reader batch must fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A batch of large strings is held off-heap by the JVM and again by each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Stored resources are read back in full, and shredding them doubles the write cost.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Avoid a sort when writing tables partitioned by resource type.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Keep sketches for common clinical codes in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Patient records can arrive years late, so streaming state has no watermark and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STATE_PARTITIONS_SETTING = "spark.wardhouse.statePartitions"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_settings_override_lock = RLock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    # By default, a file stream launches one task per landed file just to look up its size.
    parallelism_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(2 * cores, 16)
        )
    }
    # By default, this varies with the active executors, so two scans of one file could be split differently.
    parallelism_settings["spark.sql.files.minPartitionNum"] = str(cores)
    if is_local(spark):
        parallelism_settings[_SHUFFLE_PARTITIONS] = str(cores)
    return DEFAULT_SETTINGS | parallelism_settings


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to an existing session. Idempotent."""
    missing = {
        key: value
        for key, value in _get_default_settings(spark).items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    # Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(wardhouse)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. `master` defaults to the one passed to spark-submit."""
    # Unlike the legacy INT96 default, this type has statistics, which enables data skipping on timestamp filters.
    parquet_settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    builder = SparkSession.builder.appName("wardhouse").config(
        map=parquet_settings | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    Every micro-batch opens and commits each store, however small. The default therefore scales with
    the core count rather than the shuffle partition count, which is sized for full tables.
    """
    default_partitions = min(
        max(2 * spark.sparkContext.defaultParallelism, 16),
        get_shuffle_partitions(spark),
    )
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default_partitions)))


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count. Streams started in the block keep the override."""
    with _settings_override_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def run_in_parallel[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on the items concurrently, so one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
