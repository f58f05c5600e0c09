"""Offboard former advertisers by exporting their rows and deleting them from copies of the tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.filters import advertisers_in
from shelfrank.operators.history import ADVERTISER_KEY
from shelfrank.operators.joins import skew_join, prefiltered_join
from shelfrank.session import map_concurrently
from shelfrank.sources import folders
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder

# Tables that contain advertiser data, mapped to their date or timestamp column.
DATE_COLUMN_BY_TABLE = {
    "ads_views": "date",
    "product_views": "date",
    "top_products": "date",
    "top_ctr_products": "date",
    "api_requests": "requested_at",
}


def former_advertisers(histories: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return advertisers that have ranking history but are no longer in the advertiser list."""
    return advertisers_in(histories).join(
        advertisers_in(advertisers), "advertiser_id", "left_anti"
    )


@dataclass(frozen=True)
class ErasureJob:
    """A resumable erasure job that writes table copies to ``tables`` and erased rows to ``export`` under ``path``.

    Each step writes a folder and is skipped if that folder is complete, so a restart resumes where the
    last attempt stopped. Retained rows are staged before they overwrite a table copy, which leaves
    no previous version of that copy. The source tables are never modified.
    """

    spark: SparkSession
    path: str

    def run(self, sources: Tables) -> None:
        """Checkpoint the list of former advertisers, then delete their rows from a copy of every table."""
        former_ids = self._step(
            "former_advertisers",
            lambda: former_advertisers(sources.histories(), sources.advertisers),
        )
        map_concurrently(
            self.spark,
            lambda name: self._erase(name, sources, former_ids),
            DATE_COLUMN_BY_TABLE,
        )

    def receipt(self) -> DataFrame:
        """Report the exported row count and date range per former advertiser and dataset, and each dataset's final row count."""

        def summarize_table(name: str) -> DataFrame:
            day = F.col(DATE_COLUMN_BY_TABLE[name]).cast("date")
            agg_exprs = [
                F.count("*").alias("erased_rows"),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
            ]
            export_stats = (
                self._read(f"export/{name}").groupBy("advertiser_id").agg(*agg_exprs)
            )
            report_keys = self._read("former_advertisers").withColumn(
                "dataset", F.lit(name)
            )
            remaining_count = F.lit(self._read(f"tables/{name}").count()).cast("long")
            return (
                report_keys.join(export_stats, "advertiser_id", "left")
                .fillna(0)
                .withColumn("dataset_rows_left", remaining_count)
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.spark, summarize_table, DATE_COLUMN_BY_TABLE),
        )

    def _erase(self, name: str, sources: Tables, former_ids: DataFrame) -> None:
        if self._is_complete(f"checked/{name}"):
            return
        copy_dir = f"tables/{name}"
        staging_dir = f"remaining/{name}"
        folder_manager = folders.FolderManager()
        attempt_dirs = [
            f"{staging_dir}/{attempt}"
            for attempt in folders.list_folder(self.spark, f"{self.path}/{staging_dir}")
        ]
        retained_dir = next(filter(self._is_complete, attempt_dirs), None)
        if retained_dir is None:
            rows = self._step(copy_dir, lambda: sources[name])
            self._step(
                f"export/{name}", lambda: _filter_by_advertisers(rows, former_ids)
            )
            retained_dir = folder_manager.new(
                f"{self.path}/{staging_dir}", "rows"
            ).removeprefix(f"{self.path}/")
            self._write(
                skew_join(rows, former_ids, ADVERTISER_KEY, "left_anti").select(
                    rows.columns
                ),
                retained_dir,
            )
        self._write(self._read(retained_dir), copy_dir)
        if not _filter_by_advertisers(self._read(copy_dir), former_ids).isEmpty():
            raise RuntimeError(
                f"{self.path}/{copy_dir} still holds rows of a former advertiser"
            )
        folders.write_line(self.spark, f"{self.path}/checked/{name}/_SUCCESS", "")
        folder_manager.remove_all(self.spark)

    def _step(self, folder: str, compute_rows: Callable[[], DataFrame]) -> DataFrame:
        if not self._is_complete(folder):
            self._write(compute_rows(), folder)
        return self._read(folder)

    def _is_complete(self, folder: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{folder}/_SUCCESS")

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(f"{self.path}/{folder}", mode="overwrite")


def _filter_by_advertisers(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    return prefiltered_join(df, advertisers, ADVERTISER_KEY, "left_semi").select(
        df.columns
    )


@query
def erase_former_advertisers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export former advertisers' rows, delete them from copies of five tables, and return an audit report."""
    job = ErasureJob(spark, resolve_output_folder(spark, output_dir))
    job.run(Tables(spark, data_dir))
    return job.receipt()
