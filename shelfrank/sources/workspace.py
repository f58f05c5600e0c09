"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folders import FolderManager

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch = FolderManager()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A single-machine session without one gets a temporary folder. A cluster must name one,
    since its executors cannot see this machine's disk.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared folder. It is cleaned up only if created within ``temporary_scratch``."""
    return _scratch.new(get_shared_folder(spark), label)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        new_scratch_folder(spark, "output")
        if output_dir is None
        else str(output_dir).rstrip("/")
    )


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, for reuse across several steps.

    Unlike caching, this survives executor loss and gives the planner accurate size statistics.
    """
    folder = new_scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def pin_scan_partitions(scan: DataFrame) -> DataFrame:
    """Pin a file scan's partitions so they are the same on every execution, without persisting data.

    Otherwise Spark recomputes the file splits for each job, based on the cores available at the time.
    """
    spark = scan.sparkSession
    java_rdd = scan._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            java_rdd, scan._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block.

    Results are read from scratch storage lazily, so consume them inside the block.
    """
    existing_folders = _scratch.made()
    try:
        yield
    finally:
        _scratch.remove_all(spark, keep=existing_folders)
