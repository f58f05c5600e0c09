"""Snapshots of each run's output, partitioned by run date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.dates import iso_day
from shelfrank.schemas import create_empty_df
from shelfrank.sources import folders
from shelfrank.sources.csv_files import read_fixed_csv, read_written_csv, write_csv


@dataclass(frozen=True)
class Snapshots:
    """Snapshots of one dataset, stored as CSV with headers in ``run_date=yyyy-MM-dd`` folders under ``path``.

    With ``open_columns`` (used for logs), a snapshot's columns may differ from ``schema``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    open_columns: bool = False

    def folder(self, run_date: date) -> str:
        """Return the snapshot path for ``run_date``."""
        return f"{self.path}/run_date={run_date:%Y-%m-%d}"

    def write(self, rows: DataFrame, run_date: date) -> None:
        """Overwrite only the snapshot for ``run_date``, even if ``rows`` is empty."""
        write_csv(rows, self.folder(run_date))

    def is_complete(self, run_date: date) -> bool:
        """Return whether the snapshot for ``run_date`` has a ``_SUCCESS`` marker."""
        return folders.exists(self.spark, f"{self.folder(run_date)}/_SUCCESS")

    def read(self, run_date: date) -> DataFrame:
        """Read the snapshot for ``run_date``. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        return self._read([run_date])

    def read_dates(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the snapshots for ``run_dates`` in a single scan, adding a ``run_date`` column."""
        if not run_dates:
            return create_empty_df(self.spark, self.schema).withColumn(
                "run_date", F.lit(None).cast("date")
            )
        date_from_path = F.regexp_extract(
            "_metadata.file_path", r"/run_date=([\d-]+)/[^/]+$", 1
        )
        return self._read(run_dates).withColumn("run_date", date_from_path.cast("date"))

    def describe(self, run_dates: Sequence[date]) -> DataFrame:
        """Return the ``row_count`` and minimum and maximum ``date`` of the snapshot for each of ``run_dates``."""

        def summarize_snapshot(run_date: date) -> DataFrame:
            return self.read(run_date).agg(
                iso_day(F.lit(run_date)).alias("run_date"),
                F.count("*").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )

        return reduce(DataFrame.unionByName, map(summarize_snapshot, run_dates))

    def _read(self, run_dates: Sequence[date]) -> DataFrame:
        for run_date in run_dates:
            if not self.is_complete(run_date):
                raise FileNotFoundError(
                    f"There is no complete snapshot in {self.folder(run_date)}"
                )
        read_fn = read_written_csv if self.open_columns else read_fixed_csv
        return read_fn(
            self.spark, [self.folder(run_date) for run_date in run_dates], self.schema
        )
