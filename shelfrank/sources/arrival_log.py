"""A raw log partitioned by arrival day, with small-file compaction that is safe for concurrent readers."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.functions.dates import iso_day
from shelfrank.operators.sizing import fits_one_split
from shelfrank.session import clone_session
from shelfrank.sources.versioned_table import VersionedTable

UNKNOWN_DAY = "unknown"
FILE_BYTES = 128 << 20

# Each output file adds a branch to the query plan, so large compactions are batched into multiple jobs.
FILES_PER_JOB = 256
MERGE_SETTINGS = {
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Each task writes to one part. Allowing a second writer lets Spark skip sorting rows by part before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def arrival_day() -> Column:
    """Return the date of ``received_at`` as an ISO string, or ``UNKNOWN_DAY`` if it is null."""
    return F.coalesce(iso_day(F.col("received_at")), F.lit(UNKNOWN_DAY))


class ArrivalLog(VersionedTable):
    """A log where each delivery adds one part per arrival day it covers, and compaction merges each day's parts.

    Commits are atomic: readers see either a day's old parts or its new one, never both, even if a write fails.
    """

    def days(self) -> dict[str, list[str]]:
        """Return the part names grouped by arrival day."""
        parts_by_day = defaultdict(list)
        for part in self.parts():
            parts_by_day[part.partition(".")[0]].append(part)
        return dict(parts_by_day)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the rows that arrived on ``days``, without opening files for other days."""
        return self.read(self._parts_of_days(days))

    def append(self, delivery: str, rows: DataFrame) -> None:
        """Append ``rows`` idempotently, skipping the write if this ``delivery`` name was already committed."""
        self.part_of = self._new_part()
        self.commit(rows, parts=[], change=delivery)

    def compact(self, target_bytes: int = FILE_BYTES) -> list[str]:
        """Compact fragmented days into files of up to roughly ``target_bytes``, and return those days.

        A day is skipped if no two of its files fit within the target size together, or if it was already
        compacted to this size. The old files are replaced only if the row counts match.
        Each output file is written by the task that reads its input files, so there is no shuffle or sort.
        """
        compacted_suffix = f".{target_bytes}-bytes"
        candidate_days = [
            day
            for day, parts in self.days().items()
            if not all(part.endswith(compacted_suffix) for part in parts)
        ]
        fragmented_days = [
            stats
            for stats in self._sizes(candidate_days)
            if stats.two_smallest and stats.two_smallest <= target_bytes
        ]
        if not fragmented_days:
            return []
        parts = self._parts_of_days([stats.day for stats in fragmented_days])
        new_parts = {}
        for batch_index, file_dfs in enumerate(
            batched(self._merged_files(fragmented_days, target_bytes), FILES_PER_JOB)
        ):
            part = F.concat(
                self._new_part(), F.lit(f"-{batch_index}{compacted_suffix}")
            )
            new_parts |= self._write_parts(
                reduce(DataFrame.union, file_dfs).withColumn("part", part)
            )

        row_counts = (
            self._scan(new_parts.values()).groupBy(arrival_day()).count().collect()
        )
        if dict(row_counts) != {stats.day: stats.rows for stats in fragmented_days}:
            raise RuntimeError(
                f"The compacted files of {self.path} do not hold the rows of the old ones"
            )
        self._switch(uuid4().hex, parts, new_parts)
        return sorted(stats.day for stats in fragmented_days)

    def inventory(self) -> DataFrame:
        """Return the row count, distinct advertiser and product counts, and event date range per ``arrival_day``."""
        return (
            self.read()
            .groupBy(arrival_day().alias("arrival_day"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("advertiser_id").alias("advertisers"),
                F.count_distinct("product_id").alias("products"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write a delivery, repartitioned by day if small. Large ones skip the shuffle and write a file per split and day."""
        if fits_one_split(rows):
            return super()._write(rows)
        return self._write_parts(rows.withColumn("part", self._new_part()))

    def _merged_files(
        self, day_stats: Collection[Row], target_bytes: int
    ) -> Iterator[DataFrame]:
        """Yield a single-partition DataFrame per output file. Oversized input files are split across several outputs."""
        session = clone_session(self.spark, MERGE_SETTINGS)
        for stats in day_stats:
            for paths, bin_bytes in _bin_pack_files(stats.files, target_bytes):
                df = session.read.schema(self.schema).parquet(*paths)
                num_shards = math.ceil(bin_bytes / target_bytes)
                for shard in range(num_shards):
                    yield df.filter(
                        F.col("_metadata.row_index") % num_shards == shard
                    ).coalesce(1)

    def _sizes(self, days: Collection[str]) -> list[Row]:
        """Collect each day's row count, its files sorted by size, and the combined bytes of the two smallest, if any."""
        if not days:
            return []
        file_columns = [
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
        ]
        files_df = (
            self.read_days(days)
            .select(arrival_day().alias("day"), *file_columns)
            .groupBy("day", "file", "bytes")
            .count()
        )
        sorted_files = F.sort_array(F.collect_list(F.struct("bytes", "file")))
        two_smallest = (
            F.get(sorted_files, 0)["bytes"] + F.get(sorted_files, 1)["bytes"]
        ).alias("two_smallest")
        return (
            files_df.groupBy("day")
            .agg(
                F.sum("count").alias("rows"), sorted_files.alias("files"), two_smallest
            )
            .collect()
        )

    def _new_part(self) -> Column:
        return F.concat(arrival_day(), F.lit(f".{len(self.changes())}"))

    def _parts_of_days(self, days: Collection[str]) -> list[str]:
        return [
            part for day, parts in self.days().items() if day in days for part in parts
        ]


def _bin_pack_files(
    files: Collection[Row], target_bytes: int
) -> Iterator[tuple[list[str], int]]:
    """Pack files, given smallest first, into bins of up to ``target_bytes``, and yield each bin's paths and size.

    A file larger than the target gets its own bin.
    """
    paths, bin_bytes = [], 0
    for size, uri in files:
        if paths and bin_bytes + size > target_bytes:
            yield paths, bin_bytes
            paths, bin_bytes = [], 0
        paths.append(unquote(uri))
        bin_bytes += size
    yield paths, bin_bytes
