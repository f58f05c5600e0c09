"""Incremental daily rankings, computed from new log files and persisted running totals instead of the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfrank.catalog import query
from shelfrank.models import MODELS, RankingModel, union_rankings
from shelfrank.operators.events import (
    COUNTERS,
    sum_counters,
    filter_valid_events,
    product_totals,
)
from shelfrank.operators.ranking import top_k_products, with_run_date
from shelfrank.schemas import PRODUCT_KEY, RANKING_KEY
from shelfrank.session import map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources import folders
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder
from shelfrank.streaming.job import StreamJob, batch_name


class IncrementalTotals(StreamJob):
    """Merges one model's log files into its running totals. The checkpoint ensures that no file is read twice.

    Each product has one row for all events up to the ``run_date`` that last updated it. Future-dated
    events are kept in separate rows keyed by their event date.
    """

    def __init__(
        self, store: RankingStore, model: RankingModel, run_date: date
    ) -> None:
        super().__init__(store.spark, f"{store.path}/carried_totals/{model.log}")
        self.sources = (model.log,)
        self.model = model
        self.run_date = run_date
        schema = StructType(
            [field for field in model.schema if field.name in (*RANKING_KEY, *COUNTERS)]
        )
        self.totals = KeyedTable(
            self.spark, f"{self.output_dir}/totals", schema, PRODUCT_KEY
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        return (
            filter_valid_events(self.model.events(log))
            .drop("received_at")
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of events into the per-product totals."""

        def roll_up(df: DataFrame) -> DataFrame:
            return sum_counters(
                df.withColumn("date", F.greatest("date", F.lit(self.run_date))),
                RANKING_KEY,
            )

        self.totals.merge(
            roll_up(events),
            lambda existing, updates: roll_up(existing.unionByName(updates)),
            batch_name(batch_id),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class IncrementalRunner:
    """Runs the daily job incrementally, persisting totals so that each run reads only new log files.

    The output matches a full run over the same files, regardless of when their rows were received.
    Logs must be append-only Parquet: a file that is rewritten under a new name is counted again.
    """

    def __init__(self, store: RankingStore) -> None:
        self.store = store
        self.started = f"{store.path}/carried_totals/started_runs"

    def last_run_date(self) -> date | None:
        """Return the latest started run date, the high-water mark of the totals, or ``None`` before the first run."""
        return max(
            map(
                date.fromisoformat, folders.list_folder(self.store.spark, self.started)
            ),
            default=None,
        )

    def run(self, tables: Tables, run_date: date) -> None:
        """Advance the totals to ``run_date`` and publish both rankings.

        Dates may be skipped, and the latest date may be rerun.
        """
        last_date = self.last_run_date()
        if last_date is not None and run_date < last_date:
            raise ValueError(
                f"The totals stand at {last_date} and cannot go back to {run_date}; use a backfill"
            )
        folders.write_line(self.store.spark, f"{self.started}/{run_date}", "started")

        def publish(model: RankingModel) -> None:
            running_totals = IncrementalTotals(self.store, model, run_date).run_on(
                tables
            )
            totals = product_totals(running_totals, tables.advertisers, run_date)
            ranking = with_run_date(
                top_k_products(model.scored(totals), model.score), run_date
            )
            self.store.table(model).insert_absent(ranking, [run_date])

        map_concurrently(self.store.spark, publish, MODELS)
        self.store.record_completed([run_date])


@query
def incremental_ranking_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return both rankings, computed from persisted running totals and new log files.

    The first run in an output directory processes all files.
    """
    store = RankingStore(spark, resolve_output_folder(spark, output_dir))
    IncrementalRunner(store).run(Tables(spark, data_dir), run_date)
    return union_rankings(lambda model: store.table(model).read([run_date]))
