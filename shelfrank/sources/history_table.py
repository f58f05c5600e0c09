"""A Parquet table partitioned by date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.differences import find_new_rows, subtract_rows
from shelfrank.schemas import RANKING_KEY, conform_to_schema, create_empty_df
from shelfrank.sources import folders
from shelfrank.sources.workspace import materialize

DATE_PREFIX = "date="


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct dates in ``df``. Dates have low cardinality, so they are safe to collect."""
    return sorted(row.date for row in df.select("date").distinct().collect())


@dataclass(frozen=True)
class HistoryTable:
    """Stores published rankings or other rows with an advertiser and a date. Concurrent writers are not supported.

    A load reads and writes only its own date partitions, so it does not slow down as the history
    grows. The table is created on first write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = tuple(RANKING_KEY)

    def dates(self) -> list[date]:
        """Return the dates of all existing partitions."""
        names = folders.list_folder(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix(DATE_PREFIX))
            for name in names
            if name.startswith(DATE_PREFIX)
        ]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``dates`` (default: all dates). The result is empty if the table does not exist."""
        paths = [
            self._folder(day) for day in self.dates() if dates is None or day in dates
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicates."""
        self._writer(df).parquet(self.path, mode="append")

    def append_missing(self, df: DataFrame) -> None:
        """Idempotently append the rows of ``df`` missing from the table, counting duplicates (``EXCEPT ALL``)."""
        if self.dates():
            incoming_df = materialize(
                conform_to_schema(df, self.schema), "offered-rows"
            )
            df = subtract_rows(
                incoming_df, self.read(collect_distinct_dates(incoming_df))
            )
        self.append(df)

    def start_from(self, history_df: DataFrame) -> None:
        """Seed a new table with a copy of ``history_df``. Do nothing if the table already exists."""
        if not self.dates():
            self.append(history_df)

    def insert_absent(self, df: DataFrame, dates: Collection[date]) -> None:
        """Insert the rows of ``df`` for ``dates`` whose keys are not already in the table.

        Existing rows are never updated, so rerunning a load is idempotent and completes any partial write.
        """
        self.append(
            find_new_rows(
                conform_to_schema(self._of_dates(df, dates), self.schema),
                self.read(dates),
                self.key,
            )
        )

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with the matching rows of ``df``. Other partitions are unchanged."""
        self._overwrite(
            self._of_dates(df, dates), [day for day in self.dates() if day in dates]
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._overwrite(df, self.dates())

    def _overwrite(self, df: DataFrame, existing_dates: Sequence[date]) -> None:
        previous_files = {
            day: folders.list_folder(self.spark, self._folder(day))
            for day in existing_dates
        }
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite only replaces partitions that received rows, so truncate those whose files are unchanged.
        for day, files in previous_files.items():
            if folders.list_folder(self.spark, self._folder(day)) == files:
                create_empty_df(self.spark, self.schema).drop("date").write.parquet(
                    self._folder(day), mode="overwrite"
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing avoids small files and spreads a skewed date across multiple tasks.
        # Sorting enables data skipping for reads that filter by advertiser.
        rebalanced_df = conform_to_schema(df, self.schema).hint("rebalance", "date")
        return rebalanced_df.sortWithinPartitions(
            "date", "advertiser_id"
        ).write.partitionBy("date")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{DATE_PREFIX}{day}"

    @staticmethod
    def _of_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
        return df.filter(F.col("date").isin(list(dates)))
