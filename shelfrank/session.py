"""Spark session configuration, and helpers for running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join and output partitions based on runtime size statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code: jobs share many stages, and streaming queries and iterative fits repeat theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming counts keep one state entry per product. Use RocksDB so state need not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
    "spark.buffer.pageSize": "4m",
    # Avoid writing a .crc checksum file for every local file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    app_name: str = "shelfrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Cluster size and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session, tuned for many short jobs on small datasets."""
    shuffle_partitions = os.cpu_count() if cores == "*" else cores
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }
    return build_session(
        settings={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``settings``, without affecting other running jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Wait for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent callables concurrently using ``map_concurrently``."""
    map_concurrently(spark, lambda step: step(), steps)
