"""A versioned table that is hash-partitioned by key, so update cost scales with the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.joins import sieve
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import cached


class KeyedTable(VersionedTable):
    """A table hash-partitioned by ``key``. A change rewrites only the partitions containing its keys.

    The first commit fixes the partition count: ``parts`` if given, otherwise one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        parts: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.part_of = hash_partition_label(self, key, parts)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows for the keys in ``keys_df``. May also return all rows for a few false-positive keys."""
        return sieve(self.read(self.parts_of(keys_df)), keys_df, self.key)[0]

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Upsert ``merge_fn(existing_df, changes_df)`` for the changed keys. A named ``change`` is applied only once.

        ``existing_df`` may also contain all rows for a few unchanged keys, which ``merge_fn`` must preserve.
        """
        if change in self.changes():
            return
        with cached(changes_df):
            parts = self.parts_of(changes_df)
            existing_df, unchanged_df = sieve(self.read(parts), changes_df, self.key)
            self.commit(
                merge_fn(existing_df, changes_df)
                .select(self.schema.names)
                .unionByName(unchanged_df),
                parts,
                change,
            )


def hash_partition_label(
    table: VersionedTable, key: Sequence[str], parts: int | None = None
) -> Column:
    """Hash ``key`` to a partition label such as ``3-of-8``, reusing the table's existing partition count if any."""
    existing_counts = [
        int(label.rpartition("-of-")[2]) for label in table.parts() if "-of-" in label
    ]
    num_partitions = (
        existing_counts[0]
        if existing_counts
        else parts or table.spark.sparkContext.defaultParallelism
    )
    return F.concat(
        F.pmod(F.hash(*key), F.lit(num_partitions)).cast("string"),
        F.lit(f"-of-{num_partitions}"),
    )
