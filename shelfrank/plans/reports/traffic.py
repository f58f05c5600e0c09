"""Traffic reports by advertiser and product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import week_start
from shelfrank.functions.rates import click_through_rate
from shelfrank.operators.events import (
    COUNTERS,
    ad_events,
    sum_counters,
    union_events,
    product_totals,
    counter_sum_exprs,
    view_events,
)
from shelfrank.operators.filters import advertisers_in
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE, LIST_LENGTH
from shelfrank.sources.tables import Tables

MIN_SPIKE_CLICKS = 10


def add_performance_metrics(totals: DataFrame) -> DataFrame:
    """Add ``ctr`` and the CTR ranking eligibility status to each product's totals."""
    has_impressions = F.col("impressions") > 0
    has_clicks = F.col("clicks") > 0
    status = (
        F.when(has_impressions & has_clicks, "eligible")
        .when(has_impressions, "no_clicks")
        .when(has_clicks, "no_impressions")
    )
    counts = totals.select(*PRODUCT_KEY, "views", "impressions", "clicks")
    return counts.withColumns(
        {"ctr": click_through_rate(), "ctr_status": status.otherwise("not_advertised")}
    )


def compute_daily_traffic(
    events: DataFrame, advertisers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily totals and a trailing seven-day CTR per active advertiser from ``start_date`` to ``end_date``."""
    lookback_start = start_date - timedelta(6)
    days = F.sequence(F.lit(lookback_start), F.lit(end_date))
    date_spine = advertisers_in(advertisers).withColumn("date", F.explode(days))
    totals = sum_counters(
        events.filter(F.col("date").between(lookback_start, end_date)),
        ["advertiser_id", "date"],
    )
    series = date_spine.join(totals, ["advertiser_id", "date"], "left").fillna(
        0, list(COUNTERS)
    )
    window_7d = Window.partitionBy("advertiser_id").orderBy("date").rowsBetween(-6, 0)
    ctr_7d = F.try_divide(
        F.sum("clicks").over(window_7d), F.sum("impressions").over(window_7d)
    )
    daily_metrics = series.select(
        "advertiser_id",
        "date",
        "views",
        "impressions",
        "clicks",
        ctr_7d.alias("ctr_7d"),
    )
    return daily_metrics.filter(F.col("date") >= start_date)


def compute_weekly_rollup(weekly_totals: DataFrame) -> DataFrame:
    """Roll up totals per product and ``week_start`` by advertiser and week, by advertiser, by week, and overall.

    Spark counts distinct values by first grouping on them, so even the grand total is distributed across all tasks.
    """
    by_advertiser = F.grouping("advertiser_id") == 0
    by_week = F.grouping("week_start") == 0
    level = (
        F.when(by_advertiser & by_week, "advertiser_week")
        .when(by_advertiser, "advertiser")
        .when(by_week, "week")
    )
    subtotals = weekly_totals.cube("advertiser_id", "week_start").agg(
        level.otherwise("total").alias("level"),
        *counter_sum_exprs(weekly_totals),
        F.count_distinct("product_id").alias("products")
    )
    return subtotals.select(
        "level",
        "advertiser_id",
        "week_start",
        "impressions",
        "clicks",
        "products",
        click_through_rate().alias("ctr"),
    )


def compute_view_concentration(view_totals: DataFrame) -> DataFrame:
    """Compute each advertiser's median views per product, top-20 share, and products needed to cover 80% of views.

    All metrics are exact and computed from a histogram of view counts. An advertiser with N views
    has fewer than sqrt(2N) distinct counts, so no task ever has to sort a full catalog.
    """
    views = F.col("views")
    products = F.col("products")
    advertiser_window = Window.partitionBy("advertiser_id")
    preceding_window = advertiser_window.orderBy(F.desc("views")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = view_totals.groupBy("advertiser_id", "views").agg(
        F.count("*").alias("products")
    )
    cumulative_histogram = histogram.withColumns(
        {
            "products_ahead": F.coalesce(
                F.sum(products).over(preceding_window), F.lit(0)
            ),
            "views_ahead": F.coalesce(
                F.sum(products * views).over(preceding_window), F.lit(0)
            ),
            "all_products": F.sum(products).over(advertiser_window),
            "all_views": F.sum(products * views).over(advertiser_window),
        }
    )

    def clamp_to_bin_size(count: Column) -> Column:
        return F.greatest(F.least(count, products), F.lit(0))

    def views_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("products_ahead") + products >= rank, views))

    median_ranks = [
        _integer_divide(F.col("all_products") + offset, F.lit(2)) for offset in (1, 2)
    ]
    scaled_shortfall = 4 * F.col("all_views") - 5 * F.col("views_ahead")
    return cumulative_histogram.groupBy("advertiser_id").agg(
        F.sum(products).alias("products"),
        F.sum(products * views).alias("total_views"),
        ((views_at_rank(median_ranks[0]) + views_at_rank(median_ranks[1])) / 2).alias(
            "median_views"
        ),
        (
            F.sum(clamp_to_bin_size(LIST_LENGTH - F.col("products_ahead")) * views)
            / F.sum(products * views)
        ).alias("top20_share"),
        F.sum(
            clamp_to_bin_size(
                _integer_divide(scaled_shortfall + 5 * views - 1, 5 * views)
            )
        ).alias("products_for_80"),
    )


def detect_click_spikes(daily_totals: DataFrame) -> DataFrame:
    """Return the days on which a product's clicks reach ``MIN_SPIKE_CLICKS`` and exceed its prior seven-day total."""
    clicks = F.col("clicks")
    prior_week_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7, -1)
    )
    prior_clicks = F.coalesce(F.sum(clicks).over(prior_week_window), F.lit(0))
    with_prior_clicks = daily_totals.filter(clicks > 0).withColumn(
        "prior_clicks", prior_clicks
    )
    return with_prior_clicks.filter(
        (clicks >= MIN_SPIKE_CLICKS) & (clicks > F.col("prior_clicks"))
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide using integer arithmetic to avoid floating-point rounding."""
    return F.call_function("div", dividend, divisor)


@query
def product_performance(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report views, impressions, clicks and click-through rate for every product."""
    tables = Tables(spark, data_dir)
    return add_performance_metrics(
        product_totals(
            union_events(tables.ads, tables.views), tables.advertisers, run_date
        )
    )


@query
def advertiser_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build a gap-filled daily traffic series for every active advertiser."""
    tables = Tables(spark, data_dir)
    return compute_daily_traffic(
        union_events(tables.ads, tables.views), tables.advertisers, first_date, run_date
    )


@query
def traffic_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report ad traffic by advertiser and week, with subtotals for each and a grand total."""
    tables = Tables(spark, data_dir)
    week = week_start(F.col("date")).alias("week_start")
    return compute_weekly_rollup(
        product_totals(ad_events(tables.ads), tables.advertisers, run_date, by=[week])
    )


@query
def view_concentration(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each advertiser's top-20 share of views and the list length needed to cover 80% of views."""
    tables = Tables(spark, data_dir)
    return compute_view_concentration(
        product_totals(view_events(tables.views), tables.advertisers, run_date)
    )


@query
def click_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a product received more clicks than in the previous seven days combined."""
    tables = Tables(spark, data_dir)
    return detect_click_spikes(
        product_totals(ad_events(tables.ads), tables.advertisers, by=["date"])
    )
