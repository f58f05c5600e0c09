"""View rankings that favour recent popularity over all-time popularity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import age_in_weeks
from shelfrank.operators.cumulative import in_trailing_weeks
from shelfrank.operators.events import (
    sum_counters,
    aggregate_by_product,
    product_totals,
    view_events,
)
from shelfrank.operators.numbering import ranking_order, number_within
from shelfrank.operators.ranking import top_k_products
from shelfrank.operators.sizing import spread
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

# Decay weights are summed as integers, in bands of this many weeks, so that summation order
# cannot affect ties. Beyond the last band, even 10^17 views would contribute less than 10^-13.
BAND_WEEKS = 20
BANDS = 5
SCORE_DECIMALS = 12


def rank_by_rolling_week(
    views: DataFrame, advertisers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the top products by trailing seven-day views for each date from ``start_date`` to ``end_date``."""
    events = view_events(views).filter(F.col("date") >= start_date - timedelta(6))
    daily_df = product_totals(events, advertisers, end_date, by=["date"])
    # Repartition by product first so that the seven copies of each daily row are aggregated without a shuffle.
    weekly_df = sum_counters(
        in_trailing_weeks(spread(daily_df, *PRODUCT_KEY), start_date, end_date),
        [*PRODUCT_KEY, "date"],
    )
    return top_k_products(weekly_df, "views", per=["date"]).select(
        *PRODUCT_KEY, "views", "rank", "date"
    )


def rank_by_decayed_views(
    views: DataFrame, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Return the top products by exponentially decayed views, halving a view's weight for each full week of age."""
    age_weeks = age_in_weeks(run_date, F.col("date"))

    def sum_band_weights(band: int) -> Column:
        max_age = (band + 1) * BAND_WEEKS - 1
        scaled_weight = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (max_age - age_weeks).cast("int")
        )
        return (
            F.sum(
                F.when(
                    age_weeks.between(band * BAND_WEEKS, max_age), scaled_weight
                ).otherwise(0)
            )
            * 0.5**max_age
        )

    score = F.round(
        sum(sum_band_weights(band) for band in reversed(range(BANDS))), SCORE_DECIMALS
    )
    aggregates = [F.sum("views").alias("views"), score.alias("score")]
    return top_k_products(
        aggregate_by_product(view_events(views), advertisers, aggregates, run_date),
        "score",
    )


def rank_trending_products(
    views: DataFrame, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Return the products with the largest week-over-week increase in views, with their cumulative rank."""
    age_weeks = age_in_weeks(run_date, F.col("date"))
    aggregates = [
        F.sum("views").alias("views"),
        F.count_if(age_weeks == 0).alias("week_views"),
        F.count_if(age_weeks == 1).alias("prior_views"),
    ]
    totals = materialize(
        aggregate_by_product(view_events(views), advertisers, aggregates, run_date),
        "view-totals",
    )
    ranked_df = number_within(
        totals, ["advertiser_id"], ranking_order("views"), "cumulative_rank"
    )
    trending_df = ranked_df.withColumn(
        "gain", F.col("week_views") - F.col("prior_views")
    ).filter(F.col("gain") > 0)
    return top_k_products(trending_df, "gain").select(
        *PRODUCT_KEY, "week_views", "prior_views", "gain", "cumulative_rank"
    )


@query
def rolling_week_top_products(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rank products for each run date over a rolling seven-day window, so that formerly popular products age out."""
    tables = Tables(spark, data_dir)
    return rank_by_rolling_week(tables.views, tables.advertisers, first_date, run_date)


@query
def decayed_top_products(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank each advertiser's products by time-decayed views over all history."""
    tables = Tables(spark, data_dir)
    return rank_by_decayed_views(tables.views, tables.advertisers, run_date)


@query
def trending_products(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find each advertiser's top trending products, which the cumulative ranking is slow to reflect."""
    tables = Tables(spark, data_dir)
    return rank_trending_products(tables.views, tables.advertisers, run_date)
