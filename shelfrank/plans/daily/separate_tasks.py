"""The daily job as four tasks that share only stored snapshots, so that a scheduler can retry each independently.

The filter task runs first, then one ranking task per model, then the publish task. Tasks are
idempotent: a rerun overwrites its own snapshots for that date and inserts no duplicate rows.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from shelfrank.models import MODELS, RankingModel
from shelfrank.operators.events import sum_counters, filter_valid_events
from shelfrank.operators.ranking import top_k_products, with_run_date
from shelfrank.plans.daily.run import DailyRun, nullify_empty_ids
from shelfrank.schemas import PRODUCT_KEY, require_columns
from shelfrank.session import map_concurrently
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.store import RankingStore
from shelfrank.sources.workspace import materialize


def filter_task(
    inputs: Mapping[str, DataFrame], store: RankingStore, run_date: date
) -> None:
    """Write snapshots of both logs, filtered by active advertisers and run date."""
    run = DailyRun(inputs, store, run_date)
    run.check_columns()
    map_concurrently(store.spark, run.filter, MODELS)


def rank_task(
    model: RankingModel, store: RankingStore, run_date: date, k: int = LIST_LENGTH
) -> None:
    """Compute the model's ranking from its filtered snapshot and write the ranking snapshot.

    Fails before writing if the filtered snapshot does not exist or is missing a required column.
    """
    log = nullify_empty_ids(
        require_columns(store.filtered(model).read(run_date), *model.log_columns)
    )
    totals = sum_counters(filter_valid_events(model.events(log)), PRODUCT_KEY)
    ranking = with_run_date(
        top_k_products(model.scored(totals), model.score, k), run_date
    )
    store.rankings(model).write(ranking.select(model.schema.names), run_date)


def publish_task(store: RankingStore, run_date: date) -> None:
    """Insert both ranking snapshots into their tables, skipping existing keys.

    Neither table is modified unless both snapshots can be read in full.
    """

    def read_snapshot(model: RankingModel) -> DataFrame:
        return materialize(store.rankings(model).read(run_date), "ranking")

    rankings = dict(zip(MODELS, map_concurrently(store.spark, read_snapshot, MODELS)))
    map_concurrently(
        store.spark,
        lambda model: store.table(model).insert_absent(rankings[model], [run_date]),
        MODELS,
    )
    store.record_completed([run_date])
