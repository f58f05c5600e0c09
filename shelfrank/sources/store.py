"""Storage layout for the daily job's output."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models import RankingModel, union_model_tables
from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.sources import folders
from shelfrank.sources.database import Database, DatabaseTable
from shelfrank.sources.history_table import HistoryTable
from shelfrank.sources.snapshots import Snapshots


@dataclass(frozen=True)
class RankingStore:
    """Stores snapshots, ranking tables and run completion markers under ``path``.

    The ranking tables use their standard names, so ``path`` can serve as the data folder for
    read queries. If ``database`` is set, the ranking tables are stored there instead.
    """

    spark: SparkSession
    path: str
    database: Database | None = None

    def filtered(self, model: RankingModel) -> Snapshots:
        """Return the snapshots of the model's filtered input log."""
        path = f"{self.path}/snapshots/filtered_{model.log}"
        return Snapshots(self.spark, path, TABLE_SCHEMAS[model.log], open_columns=True)

    def rankings(self, model: RankingModel) -> Snapshots:
        """Return the model's ranking snapshots."""
        return Snapshots(
            self.spark, f"{self.path}/snapshots/{model.table}", model.schema
        )

    def table(self, model: RankingModel) -> HistoryTable | DatabaseTable:
        """Return the table that the model's rankings are published to."""
        if self.database is None:
            return HistoryTable(self.spark, f"{self.path}/{model.table}", model.schema)
        return DatabaseTable(self.spark, self.database, model.table, model.schema)

    def published(self) -> DataFrame:
        """Return the union of both ranking tables."""
        return union_model_tables(lambda model: self.table(model).read())

    def completed_runs(self) -> set[date]:
        """Return the run dates for which both rankings have been published."""
        return {
            date.fromisoformat(name)
            for name in folders.list_folder(self.spark, f"{self.path}/completed_runs")
        }

    def record_completed(self, run_dates: Iterable[date]) -> None:
        """Write a completion marker for each run date, indicating that both rankings have been published."""
        for run_date in set(run_dates) - self.completed_runs():
            folders.write_line(
                self.spark, f"{self.path}/completed_runs/{run_date}", "published"
            )
