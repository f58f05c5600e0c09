"""Evaluate how well rankings predict future views and clicks."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.models import TOP_CTR, TOP_PRODUCTS, union_over_models
from shelfrank.operators.events import filter_valid_events
from shelfrank.operators.filters import filter_by_event_type
from shelfrank.operators.ranking import top_k_products, build_all_ranked_lists
from shelfrank.schemas import PRODUCT_KEY, RANKING_KEY
from shelfrank.settings import CLICK, DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables


def compute_next_day_hit_rate(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each stored list, compute the share of its advertiser's next-day ``outcomes`` that its products cover.

    Log rows are shifted back one day and unioned with the list entries, so two aggregations
    replace an outer join and duplicates on either side cause no fan-out.
    """
    list_entries = history.select(
        *RANKING_KEY, F.lit(True).alias("is_listed"), F.lit(0).alias("events")
    )
    next_day_events = filter_valid_events(outcomes).select(
        *PRODUCT_KEY,
        F.date_sub("date", 1).alias("date"),
        F.lit(False).alias("is_listed"),
        F.lit(1).alias("events")
    )
    product_stats = (
        list_entries.unionByName(next_day_events)
        .groupBy(*RANKING_KEY)
        .agg(F.bool_or("is_listed").alias("is_listed"), F.sum("events").alias("events"))
    )
    list_stats = product_stats.groupBy("advertiser_id", "date").agg(
        F.bool_or("is_listed").alias("is_stored"),
        F.sum("events").alias("next_day_events"),
        F.sum(F.when(F.col("is_listed"), F.col("events")).otherwise(0)).alias("hits"),
    )
    return (
        list_stats.filter("is_stored")
        .drop("is_stored")
        .withColumn("hit_rate", F.try_divide("hits", "next_day_events"))
    )


def evaluate_holdout(inputs: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Evaluate both rankings for ``run_date`` against the next week's clicks, reporting captured clicks and NDCG."""
    in_holdout_window = F.col("date").between(
        run_date + timedelta(1), run_date + timedelta(7)
    )
    clicks = filter_valid_events(
        filter_by_event_type(inputs["ads_views"], CLICK)
    ).filter(in_holdout_window)
    gains = clicks.groupBy(*PRODUCT_KEY).agg(F.count("*").alias("gain"))
    ideal_dcg = (
        top_k_products(gains, "gain")
        .groupBy("advertiser_id")
        .agg(_discounted_gain().alias("ideal"))
    )
    actual_dcg = (
        build_all_ranked_lists(inputs, run_date)
        .join(gains, PRODUCT_KEY, "left")
        .fillna(0, ["gain"])
        .groupBy("model", "advertiser_id")
        .agg(
            F.sum("gain").alias("captured_clicks"), _discounted_gain().alias("achieved")
        )
    )
    scored = actual_dcg.join(ideal_dcg, "advertiser_id", "left")
    return scored.select(
        "model",
        "advertiser_id",
        "captured_clicks",
        F.try_divide("achieved", "ideal").alias("ndcg"),
    )


def _discounted_gain() -> Column:
    return F.sum(F.col("gain") / F.log2(F.col("rank") + 1))


@query
def backtest_stored_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every published ranking by the share of the next day's views or clicks that it covered."""
    tables = Tables(spark, data_dir)
    outcomes = {
        TOP_PRODUCTS: tables.views,
        TOP_CTR: filter_by_event_type(tables.ads, CLICK),
    }
    return union_over_models(
        lambda model: compute_next_day_hit_rate(tables.history(model), outcomes[model])
    )


@query
def holdout_ranking_quality(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the ranking quality of the two models, using the following week's clicks as a holdout set."""
    return evaluate_holdout(Tables(spark, data_dir), run_date)
