"""A Parquet table with atomic, idempotent commits.

Plain Parquet cannot be updated in place safely: a failed job leaves a partially written table,
and a replayed batch is double-counted. Instead, each update writes a new data folder followed
by a small commit file, named after the change, that lists the folders in the current version.
"""

import json
from collections.abc import Collection
from typing import Self
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.schemas import conform_to_schema, create_empty_df
from shelfrank.sources import folders

PART_PREFIX = "part="


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``VersionedTable``, whose files must not be read as plain Parquet."""
    return folders.exists(spark, f"{path}/commits")


class VersionedTable:
    """A table updated through atomic commits. Concurrent writers are not supported.

    ``part_of`` is an optional partition expression that maps each row to a simple label, such as
    its date, so a change reads and rewrites only the affected partitions. An instance sees a
    snapshot of the table as of its construction, plus its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_of: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part_of = part_of
        self._written = folders.FolderManager()
        commits = [
            name
            for name in folders.list_folder(spark, f"{path}/commits")
            if name.endswith(".json")
        ]
        self._changes = {
            unquote(name.removesuffix(".json").partition("-")[2]) for name in commits
        }
        self._parts = (
            json.loads(folders.read_line(spark, f"{path}/commits/{commits[-1]}"))
            if commits
            else {}
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, inferring its schema by merging the schemas of its data files."""
        table = cls(spark, path, StructType())
        if paths := [f"{table.path}/{folder}" for folder in table._parts.values()]:
            table.schema = spark.read.parquet(*paths, mergeSchema=True).schema
        return table

    def changes(self) -> frozenset[str]:
        """Return the names of all committed changes."""
        return frozenset(self._changes)

    def parts(self) -> list[str]:
        """Return the labels of all non-empty partitions."""
        return sorted(self._parts)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return [row[0] for row in df.select(self.part_of).distinct().collect()]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the partitions in ``parts`` (default: the whole table)."""
        return self._scan(
            [
                folder
                for label, folder in self._parts.items()
                if parts is None or label in parts
            ]
        )

    def commit(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        change: str | None = None,
    ) -> None:
        """Overwrite ``parts`` (default: the whole table) with ``df``. A named ``change`` is applied only once.

        Partitions written by this instance are deleted once they are unreferenced by two consecutive
        commits, which gives readers of the previous version time to finish.
        """
        change = change or uuid4().hex
        if change not in self._changes:
            self._switch(change, parts, self._write(conform_to_schema(df, self.schema)))

    def unused_folders(self) -> list[str]:
        """List folders left by superseded partitions and failed commits. Delete them only while no writer is active."""
        in_use = self._folders_in_use()
        names = folders.list_folder(self.spark, self.path)
        data_dirs = {
            f"{self.path}/{name}" for name in names if name.startswith("rows-")
        }
        partition_dirs = {
            f"{folder}/{name}"
            for folder in data_dirs & in_use
            for name in folders.list_folder(self.spark, folder)
        }
        return sorted((data_dirs | partition_dirs) - in_use)

    def _folders_in_use(self) -> set[str]:
        """Return the current partition folders and their parent data folders."""
        return {
            f"{self.path}/{name}"
            for folder in self._parts.values()
            for name in (folder, folder.partition("/")[0])
        }

    def _scan(self, partition_dirs: Collection[str]) -> DataFrame:
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folder}" for folder in partition_dirs]
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        if self.part_of is None:
            return self._write_parts(df.withColumn("part", F.lit("all")))
        return self._write_parts(
            df.withColumn("part", self.part_of).hint("rebalance", "part")
        )

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder, partitioned by ``part``, and return each partition's relative path by label."""
        folder = self._written.new(self.path, "rows")
        name = folder.rpartition("/")[2]
        df.write.partitionBy("part").parquet(folder)
        entries = [
            entry
            for entry in folders.list_folder(self.spark, folder)
            if entry.startswith(PART_PREFIX)
        ]
        self._written.subdivide(folder, entries)
        return {
            unquote(entry.removeprefix(PART_PREFIX)): f"{name}/{entry}"
            for entry in entries
        }

    def _switch(
        self, change: str, parts: Collection[str] | None, new_parts: dict[str, str]
    ) -> None:
        """Commit a version that replaces ``parts`` with ``new_parts``, then delete expired folders."""
        retained_parts = (
            {}
            if parts is None
            else {
                label: folder
                for label, folder in self._parts.items()
                if label not in parts
            }
        )
        if conflicting_parts := sorted(retained_parts.keys() & new_parts.keys()):
            raise ValueError(
                f"Change {change} has rows for parts that it does not replace: {conflicting_parts}"
            )
        previous_dirs = self._folders_in_use()
        self._record(change, {**retained_parts, **new_parts})
        self._written.remove_all(
            self.spark, keep=previous_dirs | self._folders_in_use()
        )

    def _record(self, change: str, parts: dict[str, str]) -> None:
        temp_path = f"{self.path}/commits/{uuid4().hex}.draft"
        folders.write_line(self.spark, temp_path, json.dumps(parts))
        folders.move(
            self.spark,
            temp_path,
            f"{self.path}/commits/{len(self._changes):010d}-{quote(change, safe='')}.json",
        )
        self._changes.add(change)
        self._parts = parts
