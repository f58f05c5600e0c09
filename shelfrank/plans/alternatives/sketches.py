"""Approximate aggregations using bounded-size sketches, for catalogs too large to keep a counter per product."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfrank.catalog import query
from shelfrank.functions.rates import click_through_rate
from shelfrank.operators.cumulative import in_trailing_weeks
from shelfrank.operators.events import (
    ad_events,
    filter_valid_events,
    product_totals,
    view_events,
)
from shelfrank.operators.filters import filter_active_advertisers
from shelfrank.operators.ranking import top_k_products
from shelfrank.schemas import COUNT, DAY, TEXT, make_schema
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE, LIST_LENGTH, run_dates
from shelfrank.sources.history_table import HistoryTable
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder

# Number of frequent-items sketches that an advertiser's products are hashed into. Greater than LIST_LENGTH.
NUM_SHARDS = 32
# With this many counters, a sketch's error is at most 3.5 / 8192 of the views it processed.
COUNTERS_PER_SKETCH = 6144
# Sketches are pre-merged in groups of this many input partitions, so that no single task receives all of them.
MERGE_FAN_IN = 1000

# 2^14 registers give a distinct count a standard error of 0.8%, in at most 16 KB.
HLL_BITS = 14
DAILY_SUMMARY_SCHEMA = make_schema(
    advertiser_id=TEXT, views=COUNT, products=BinaryType(), date=DAY
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_top_products(
    events: DataFrame, advertisers: DataFrame, fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Estimate each active advertiser's most viewed products, with ``est_views`` accurate to 0.1% of ``total_views``.

    Sharding distributes a large advertiser across tasks. Shards hold disjoint products, so their
    counts need no merging. If views are so uniform that there are no heavy hitters, a sketch
    returns no items. Any product is then an equally valid result, so the shard falls back to one of its own.
    """
    shard = F.pmod(F.xxhash64("product_id"), F.lit(NUM_SHARDS))
    sharded_events = events.withColumns(
        {"shard": shard, "origin": F.floor(F.spark_partition_id() / fan_in)}
    )
    partial_sketches = sharded_events.groupBy("advertiser_id", "shard", "origin").agg(
        F.expr(f"approx_top_k_accumulate(product_id, {COUNTERS_PER_SKETCH})").alias(
            "sketch"
        ),
        F.min("product_id").alias("example"),
        F.count("*").alias("views"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {COUNTERS_PER_SKETCH})"
    shards = partial_sketches.groupBy("advertiser_id", "shard").agg(
        F.expr(f"approx_top_k_estimate({merge_expr}, {LIST_LENGTH})").alias("frequent"),
        F.min("example").alias("example"),
        F.sum("views").alias("views"),
    )
    total_views = F.sum("views").over(Window.partitionBy("advertiser_id"))
    shards = filter_active_advertisers(shards, advertisers).withColumn(
        "total_views", total_views
    )
    candidates = shards.select("*", F.inline_outer("frequent")).select(
        "advertiser_id",
        F.coalesce("item", "example").alias("product_id"),
        F.coalesce("count", F.lit(1)).alias("est_views"),
        "total_views",
    )
    return top_k_products(candidates, "est_views").select(
        "advertiser_id", "rank", "product_id", "est_views", "total_views"
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return the view count and a HyperLogLog sketch of viewed products per advertiser and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), HLL_BITS)
    return events.groupBy("advertiser_id", "date").agg(
        F.count("*").alias("views"), sketch.alias("products")
    )


def estimate_weekly_distinct_products(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Roll up ``build_daily_sketches`` output into trailing-week views and estimated distinct products per date."""
    weekly_groups = in_trailing_weeks(daily_sketches, start_date, end_date).groupBy(
        "advertiser_id", "date"
    )
    return weekly_groups.agg(
        F.sum("views").alias("views"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("est_products"),
    )


def estimate_ctr_quantiles(ad_totals: DataFrame) -> DataFrame:
    """Estimate each advertiser's CTR ``QUANTILES`` over products with at least one impression."""
    estimates = F.percentile_approx(
        click_through_rate(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    with_impressions = ad_totals.filter(F.col("impressions") > 0)
    summary = with_impressions.groupBy("advertiser_id").agg(
        F.count("*").alias("products"), estimates.alias("estimates")
    )
    return summary.select(
        "advertiser_id",
        "products",
        *[
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ],
    )


@query
def approx_top_products(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each advertiser's 20 most viewed products with bounded memory per advertiser."""
    tables = Tables(spark, data_dir)
    return estimate_top_products(
        filter_valid_events(view_events(tables.views), run_date), tables.advertisers
    )


@query
def approx_weekly_distinct_products(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store daily sketches of viewed products and use them to estimate distinct products per trailing week."""
    tables = Tables(spark, data_dir)
    dates = run_dates(first_date - timedelta(6), run_date)
    sketch_table = HistoryTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/daily_product_sketches",
        DAILY_SUMMARY_SCHEMA,
    )
    events = filter_valid_events(view_events(tables.views), run_date).filter(
        F.col("date") >= dates[0]
    )
    sketch_table.replace_dates(
        filter_active_advertisers(build_daily_sketches(events), tables.advertisers),
        dates,
    )
    return estimate_weekly_distinct_products(
        sketch_table.read(dates), first_date, run_date
    )


@query
def approx_ctr_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the distribution of click-through rates across each advertiser's products."""
    tables = Tables(spark, data_dir)
    return estimate_ctr_quantiles(
        product_totals(ad_events(tables.ads), tables.advertisers, run_date)
    )
