"""Per-advertiser product rankings for one or more run dates."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.search import date_at, date_lower_bound_index
from shelfrank.models import RankingModel, union_over_models
from shelfrank.operators.cumulative import at_every_step, total_spans
from shelfrank.operators.events import COUNTERS, product_totals
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import ranking_order, top_k
from shelfrank.operators.sizing import fits_broadcast
from shelfrank.schemas import PRODUCT_KEY, create_empty_df
from shelfrank.settings import LIST_LENGTH


def top_k_products(
    scored_df: DataFrame, score_col: str, k: int = LIST_LENGTH, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, grouped by advertiser and the ``per`` columns, with a ``rank`` column."""
    return top_k(scored_df, [*per, "advertiser_id"], ranking_order(score_col), k)


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Set the ``date`` column to the run date."""
    return df.withColumn("date", F.lit(run_date))


def build_ranked_lists(
    model: RankingModel,
    log: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active advertiser's top ``k`` products over all history up to ``run_date``, with ``rank``."""
    totals = product_totals(model.events(log), advertisers, run_date)
    return top_k_products(model.scored(totals), model.score, k)


def build_all_ranked_lists(
    inputs: Mapping[str, DataFrame], run_date: date, k: int = LIST_LENGTH
) -> DataFrame:
    """Return model, advertiser_id, product_id and rank for both models. ``inputs`` is keyed by table name."""

    def build_for_model(model: RankingModel) -> DataFrame:
        return build_ranked_lists(
            model, inputs[model.log], inputs["advertiser_ids"], run_date, k
        ).select(*PRODUCT_KEY, "rank")

    return union_over_models(build_for_model)


def rank(
    model: RankingModel,
    log: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the ranking for ``run_date`` in the model's table schema."""
    return with_run_date(
        build_ranked_lists(model, log, advertisers, run_date, k), run_date
    ).select(*model.schema.names)


def rank_for_dates(
    model: RankingModel,
    log: DataFrame,
    advertisers: DataFrame,
    run_dates: Iterable[date],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the rankings for all ``run_dates`` in one log scan, equivalent to calling ``rank`` for each.

    Each event is counted once, at the first run date that includes it, and running totals carry
    it forward to later dates. The dates need not be consecutive. For a large log, counts that
    cannot reach the top ``k`` are pruned before they are carried forward.
    """
    dates = sorted(set(run_dates))
    if not dates:
        return create_empty_df(log.sparkSession, model.schema)
    step = date_lower_bound_index(F.col("date"), dates).alias("step")
    deltas = product_totals(model.events(log), advertisers, dates[-1], by=[step])
    spans = model.scored(total_spans(deltas, PRODUCT_KEY, len(dates)))
    if model.score in COUNTERS and not fits_broadcast(log):
        spans = _prune_candidates(spans, model.score, k)
    rankings = top_k_products(at_every_step(spans), model.score, k, per=["step"])
    return rankings.withColumn("date", date_at(F.col("step"), dates)).select(
        *model.schema.names
    )


def _prune_candidates(spans: DataFrame, count_col: str, k: int) -> DataFrame:
    """Drop totals below the advertiser's ``k``-th highest count on the first date.

    Counts never decrease, so these totals cannot be in the top ``k`` on any date.
    """
    initial_top_k = top_k_products(spans.filter(F.col("step") == 0), count_col, k)
    thresholds = initial_top_k.filter(F.col("rank") == k).select(
        "advertiser_id", F.col(count_col).alias("bar")
    )
    return skew_join(spans, thresholds, ["advertiser_id"], "left").filter(
        F.col(count_col) >= F.coalesce("bar", F.lit(0))
    )
