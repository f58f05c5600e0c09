"""The daily job: filter both logs, rank with both models, write snapshots and publish."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.models import MODELS, RankingModel
from shelfrank.operators import ranking
from shelfrank.operators.filters import filter_log
from shelfrank.schemas import DAY, PRODUCT_KEY, TEXT, make_schema, require_columns
from shelfrank.session import run_concurrently, map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE, LIST_LENGTH
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables, read_table
from shelfrank.sources.workspace import resolve_output_folder

INPUT_TABLES = ("ads_views", "product_views", "advertiser_ids")

# Columns used by the job. Any others pass through to the filtered snapshots unchanged.
INPUT_SCHEMA = make_schema(advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DAY)


@dataclass(frozen=True)
class DailyRun:
    """The daily job for one run date. Each step is idempotent and can be scheduled as a separate task.

    ``inputs`` holds the tables named in ``INPUT_TABLES``.
    """

    inputs: Mapping[str, DataFrame]
    store: RankingStore
    run_date: date
    k: int = LIST_LENGTH

    def filter(self, model: RankingModel) -> DataFrame:
        """Filter the model's log to active advertisers, write the snapshot and return the filtered rows."""
        filtered_df = filter_log(
            self.inputs[model.log], self.inputs["advertiser_ids"], self.run_date
        )
        self.store.filtered(model).write(filtered_df, self.run_date)
        return filtered_df

    def rank(self, model: RankingModel) -> None:
        """Compute the model's ranking and write its snapshot.

        This reads the source log rather than the filtered snapshot, because scanning a few
        source columns is cheaper than re-parsing the entire text snapshot.
        """
        ranked_df = ranking.rank(
            model,
            self.inputs[model.log],
            self.inputs["advertiser_ids"],
            self.run_date,
            self.k,
        )
        self.store.rankings(model).write(ranked_df, self.run_date)

    def snapshot(self, model: RankingModel) -> DataFrame:
        """Read the model's ranking snapshot."""
        return self.store.rankings(model).read(self.run_date)

    def publish(self, model: RankingModel) -> None:
        """Insert the snapshot's rows into the model's table, skipping existing keys."""
        self.store.table(model).insert_absent(self.snapshot(model), [self.run_date])

    def check_columns(self) -> None:
        """Raise ``ValueError`` if an input is missing a required column."""
        require_columns(self.inputs["advertiser_ids"], "advertiser_id")
        for model in MODELS:
            require_columns(self.inputs[model.log], *model.log_columns)

    def check_dates(self, model: RankingModel) -> None:
        """Scan the ``date`` column of the model's log so that any malformed value raises an error."""
        self.inputs[model.log].agg(F.max("date")).collect()

    def run(self, resume: bool = False, snapshot_logs: bool = True) -> None:
        """Run all steps. A rerun overwrites the snapshots; with ``resume``, completed snapshots are kept.

        A missing column fails the run before anything is written. A malformed date in any row fails it
        before anything is published. The filtered logs are by far the largest output and no step
        reads them; set ``snapshot_logs=False`` to skip writing them.
        """
        self.check_columns()
        steps = []
        for model in MODELS:
            if not (resume and self.store.filtered(model).is_complete(self.run_date)):
                steps.append(
                    partial(self.filter if snapshot_logs else self.check_dates, model)
                )
            if not (resume and self.store.rankings(model).is_complete(self.run_date)):
                steps.append(partial(self.rank, model))
        run_concurrently(self.store.spark, *steps)
        map_concurrently(self.store.spark, self.publish, MODELS)
        self.store.record_completed([self.run_date])


def nullify_empty_ids(df: DataFrame) -> DataFrame:
    """Replace empty IDs with null. CSV cannot reliably distinguish them, and rankings must not depend on the format."""
    return df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in PRODUCT_KEY if name in df.columns}
    )


def read_inputs(
    spark: SparkSession, locations: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each input from its table or CSV files with headers, matching columns by name and nullifying empty IDs."""

    def read_input(name: str) -> DataFrame:
        return nullify_empty_ids(read_table(spark, locations[name], INPUT_SCHEMA))

    return dict(zip(INPUT_TABLES, map_concurrently(spark, read_input, INPUT_TABLES)))


def read_inputs_from_tables(tables: Tables) -> dict[str, DataFrame]:
    """Read the job's inputs from a data directory using ``read_inputs``."""
    return read_inputs(
        tables.spark, {name: tables.locate(name) for name in INPUT_TABLES}
    )


@query
def daily_ranking_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full daily job and return the contents of both ranking tables."""
    store = RankingStore(spark, resolve_output_folder(spark, output_dir))
    DailyRun(read_inputs_from_tables(Tables(spark, data_dir)), store, run_date).run()
    return store.published()
