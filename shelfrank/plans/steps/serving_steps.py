"""Queries for each intermediate step between the view ranking history and a service response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import window_start_date
from shelfrank.models import TOP_PRODUCTS
from shelfrank.operators.filters import filter_by_advertiser
from shelfrank.operators.history import (
    daily_top_rows,
    latest_dates,
    latest_rows,
    with_daily_rank,
    recent_rows,
)
from shelfrank.operators.numbering import ranking_order
from shelfrank.sources.tables import Tables


@query
def latest_date(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return each advertiser's latest published date and the start date of its history window."""
    latest_df = latest_dates(_load_advertiser_history(spark, data_dir, advertiser))
    return latest_df.withColumn("window_start", window_start_date(F.col("latest_date")))


@query
def latest_snapshot(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the rows for each advertiser's latest date, sorted by advertiser, then by views descending."""
    return latest_rows(_load_advertiser_history(spark, data_dir, advertiser)).orderBy(
        "advertiser_id", *ranking_order("views")
    )


@query
def trailing_window(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the rows in the seven-day window ending on each advertiser's latest date."""
    return recent_rows(_load_advertiser_history(spark, data_dir, advertiser))


@query
def daily_rank(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Rank the rows within each advertiser and date by views descending."""
    return with_daily_rank(
        _load_advertiser_history(spark, data_dir, advertiser), "views"
    )


@query
def daily_winner(
    spark: SparkSession, data_dir: str, advertiser: str | None = None
) -> DataFrame:
    """Return the top-ranked row per advertiser and date, sorted by advertiser, then by date descending."""
    return daily_top_rows(
        _load_advertiser_history(spark, data_dir, advertiser), "views"
    ).orderBy("advertiser_id", F.desc("date"))


def _load_advertiser_history(
    spark: SparkSession, data_dir: str, advertiser: str | None
) -> DataFrame:
    return filter_by_advertiser(
        Tables(spark, data_dir).history(TOP_PRODUCTS), advertiser
    )
