"""Queries for the service's three read endpoints: recommendations, seven-day history and statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import window_start_date
from shelfrank.models import TOP_CTR, TOP_PRODUCTS, RankingModel
from shelfrank.operators.filters import filter_by_advertiser
from shelfrank.operators.history import (
    daily_top_rows,
    rank_latest_rows,
    with_daily_rank,
    filter_to_max_date,
)
from shelfrank.settings import HISTORY_DAYS
from shelfrank.sources.tables import Tables


def recommendations(
    model: RankingModel, history: DataFrame, advertiser: str | None = None
) -> DataFrame:
    """Return the stored rows for each advertiser's latest date, ranked by descending score, with no limit.

    If ``advertiser`` is given, only its rows are read and the result is sorted by rank.
    """
    columns = ["advertiser_id", "rank", "product_id", model.score, "date"]
    if advertiser is None:
        return rank_latest_rows(history, model.score).select(columns)
    rows = filter_to_max_date(filter_by_advertiser(history, advertiser))
    return with_daily_rank(rows, model.score).select(columns).orderBy("rank")


def recent_winners(
    model: RankingModel,
    history: DataFrame,
    advertiser: str | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the top product for each stored date within each advertiser's last ``days`` days.

    Top products are selected first, so each list is reduced to one row before the shuffle and the
    window that finds the latest date processes one row per day. If ``advertiser`` is given, only its
    rows are read and the result is sorted newest first.
    """
    daily_top = daily_top_rows(filter_by_advertiser(history, advertiser), model.score)
    latest_date = F.max("date").over(Window.partitionBy("advertiser_id"))
    recent = daily_top.withColumn(
        "is_recent", F.col("date") >= window_start_date(latest_date, days)
    ).filter("is_recent")
    result = recent.select("advertiser_id", "date", "product_id", model.score)
    return result if advertiser is None else result.orderBy(F.desc("date"))


def compute_service_stats(histories: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct advertisers that each model has ever ranked.

    ``advertiser_count``, the value that the service reports, is the CTR model's count.
    """
    top_products_count, top_ctr_count = (
        F.count_if(F.col("model") == model.name) for model in (TOP_PRODUCTS, TOP_CTR)
    )
    return (
        histories.select("model", "advertiser_id")
        .distinct()
        .agg(
            top_ctr_count.alias("advertiser_count"),
            top_products_count.alias("top_products_advertisers"),
            top_ctr_count.alias("top_ctr_advertisers"),
        )
    )


@query
def latest_top_products(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the current recommendations by views, for one or all advertisers."""
    return recommendations(
        TOP_PRODUCTS, Tables(spark, data_dir).history(TOP_PRODUCTS), advertiser
    )


@query
def latest_top_ctr(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the current recommendations by click-through rate, for one or all advertisers."""
    return recommendations(
        TOP_CTR, Tables(spark, data_dir).history(TOP_CTR), advertiser
    )


@query
def history_top_products(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the most viewed product on each of an advertiser's last seven days."""
    return recent_winners(
        TOP_PRODUCTS, Tables(spark, data_dir).history(TOP_PRODUCTS), advertiser
    )


@query
def history_top_ctr(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the top product by click-through rate on each of an advertiser's last seven days."""
    return recent_winners(TOP_CTR, Tables(spark, data_dir).history(TOP_CTR), advertiser)


@query
def advertiser_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the advertisers that have ever had a published ranking, per model."""
    return compute_service_stats(Tables(spark, data_dir).histories())
