"""Data quality reports on dropped log rows, late arrivals and advertiser mismatches across tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import run_start
from shelfrank.operators.events import union_logs
from shelfrank.operators.filters import advertisers_in
from shelfrank.settings import CLICK, DEFAULT_RUN_DATE, IMPRESSION
from shelfrank.sources.tables import Tables

ADVERTISER_TABLES = (
    "advertiser_ids",
    "ads_views",
    "product_views",
    "top_products",
    "top_ctr_products",
)


def count_rows_by_outcome(
    logs: DataFrame, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Count each log's rows by their first matching drop reason, labeling retained rows as ``counted``.

    Rows are pre-aggregated, so the advertiser list is joined to only a few rows per advertiser.
    """
    has_other_type = (F.col("dataset") == "ads_views") & (
        F.col("type").isNull() | ~F.col("type").isin(CLICK, IMPRESSION)
    )
    outcome_if_active = (
        F.when(F.col("date").isNull(), "null_date")
        .when(F.col("date") > run_date, "after_run_date")
        .when(F.col("product_id").isNull(), "null_product")
        .when(has_other_type, "other_type")
        .otherwise("counted")
    )
    outcome = (
        F.when(F.col("advertiser_id").isNull(), "null_advertiser")
        .when(F.col("is_active").isNull(), "inactive_advertiser")
        .otherwise(F.col("if_active"))
    )
    counts = logs.groupBy(
        "dataset", "advertiser_id", outcome_if_active.alias("if_active")
    ).count()
    flagged = counts.join(
        advertisers_in(advertisers).withColumn("is_active", F.lit(True)),
        "advertiser_id",
        "left",
    )
    return flagged.groupBy("dataset", outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("advertiser_id").alias("advertisers"),
    )


def count_late_arrivals(logs: DataFrame) -> DataFrame:
    """For each log and event date, count the rows that arrived after that date's run had started.

    The first aggregation groups by advertiser only for late rows, so the on-time
    majority is reduced to one row per day in each task.
    """
    is_late = F.col("received_at") > run_start(F.col("date"))
    per_advertiser = (
        logs.filter(F.col("date").isNotNull())
        .groupBy(
            "dataset",
            "date",
            F.when(is_late, F.col("advertiser_id")).alias("late_advertiser"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(F.col("received_at").isNull()).alias("unknown_rows"),
            F.max("received_at").alias("last_arrival"),
        )
    )
    return per_advertiser.groupBy("dataset", "date").agg(
        *[
            F.sum(name).alias(name)
            for name in ("row_count", "late_rows", "unknown_rows")
        ],
        F.count("late_advertiser").alias("late_advertisers"),
        F.datediff(F.max("last_arrival").cast("date"), "date").alias("max_lag_days"),
    )


def find_likely_typos(logs: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return unlisted advertiser ids that match a listed id after trimming and lowercasing, with dropped row counts.

    If several listed ids match, the smallest is reported.
    """
    normalized_id = F.lower(F.trim("advertiser_id")).alias("spelling")
    active_ids = advertisers_in(advertisers)
    canonical_ids = active_ids.groupBy(normalized_id).agg(
        F.min("advertiser_id").alias("listed_as")
    )
    traffic = logs.groupBy("advertiser_id").agg(
        F.count_if(F.col("dataset") == "ads_views").alias("ad_rows"),
        F.count_if(F.col("dataset") == "product_views").alias("view_rows"),
    )
    unmatched = traffic.join(active_ids, "advertiser_id", "left_anti").select(
        "*", normalized_id
    )
    return unmatched.join(canonical_ids, "spelling").select(
        "advertiser_id", "listed_as", "ad_rows", "view_rows"
    )


def compute_advertiser_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report which of the ``ADVERTISER_TABLES`` each advertiser appears in, using a single aggregation."""
    occurrences = reduce(
        DataFrame.unionByName,
        [
            tables[name].select("advertiser_id", F.lit(name).alias("source"))
            for name in ADVERTISER_TABLES
        ],
    )

    def count_rows_in(table_name: str) -> Column:
        return F.count_if(F.col("source") == table_name)

    return (
        occurrences.filter(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            count_rows_in("advertiser_ids").alias("list_entries"),
            (count_rows_in("advertiser_ids") > 0).alias("is_active"),
            count_rows_in("ads_views").alias("ad_rows"),
            count_rows_in("product_views").alias("view_rows"),
            (count_rows_in("top_products") > 0).alias("has_top_products"),
            (count_rows_in("top_ctr_products") > 0).alias("has_top_ctr"),
        )
    )


@query
def filter_drop_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how many log rows a run counts toward a ranking and how many it drops, by reason."""
    tables = Tables(spark, data_dir)
    return count_rows_by_outcome(
        union_logs(tables.ads, tables.views), tables.advertisers, run_date
    )


@query
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per event date, to help decide which dates to rerun."""
    tables = Tables(spark, data_dir)
    return count_late_arrivals(union_logs(tables.ads, tables.views))


@query
def mistyped_advertiser_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active advertisers' traffic that is dropped because the id has the wrong case or surrounding spaces."""
    tables = Tables(spark, data_dir)
    return find_likely_typos(union_logs(tables.ads, tables.views), tables.advertisers)


@query
def advertiser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the advertiser list with the logs and the published rankings."""
    return compute_advertiser_coverage(Tables(spark, data_dir))
