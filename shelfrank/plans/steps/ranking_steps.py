"""Queries for each intermediate step between the logs and the rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import iso_day
from shelfrank.models import TOP_CTR, TOP_PRODUCTS, RankingModel
from shelfrank.operators.events import product_totals
from shelfrank.operators.filters import (
    advertisers_in,
    filter_active_advertisers,
    filter_by_event_type,
    filter_up_to_date,
)
from shelfrank.operators.numbering import ranking_order
from shelfrank.operators.ranking import top_k_products
from shelfrank.plans.uploads.parsing import RECORDS_PER_CHUNK, parse_uploads
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import CLICK, DEFAULT_RUN_DATE, IMPRESSION
from shelfrank.sources.tables import Tables


@query
def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each uploaded record; invalid dates parse to null."""
    chunks_df = parse_uploads(Tables(spark, data_dir)["log_files"])
    records_df = chunks_df.select(
        "file_id", "piece", F.posexplode_outer("events").alias("place", "event")
    )
    return records_df.filter(F.col("place").isNotNull()).select(
        "file_id",
        (F.col("piece") * RECORDS_PER_CHUNK + F.col("place") + 1).alias("record_no"),
        F.col("event.date").alias("written"),
        F.col("event.day").alias("date"),
        iso_day(F.col("event.day")).alias("iso_day"),
    )


@query
def distinct_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active advertisers."""
    return advertisers_in(Tables(spark, data_dir).advertisers)


@query
def active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter product views to active advertisers, across all dates."""
    tables = Tables(spark, data_dir)
    return filter_active_advertisers(tables.views, tables.advertisers)


@query
def date_cutoff(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Filter product views to those on or before the run date, across all advertisers."""
    return filter_up_to_date(Tables(spark, data_dir).views, run_date)


@query
def event_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ad events to clicks and impressions, matching the event type exactly."""
    return filter_by_event_type(Tables(spark, data_dir).ads, CLICK, IMPRESSION)


@query
def view_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count views per active advertiser and product up to the run date."""
    return _compute_totals(TOP_PRODUCTS, Tables(spark, data_dir), run_date)


@query
def click_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count clicks per active advertiser and product up to the run date, omitting products with none."""
    return _compute_totals(TOP_CTR, Tables(spark, data_dir), run_date, CLICK).select(
        *PRODUCT_KEY, "clicks"
    )


@query
def impression_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count impressions per active advertiser and product up to the run date, omitting products with none."""
    return _compute_totals(
        TOP_CTR, Tables(spark, data_dir), run_date, IMPRESSION
    ).select(*PRODUCT_KEY, "impressions")


@query
def ctr_ratio(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return clicks, impressions and CTR for each product with both event types, before the top-k limit."""
    return TOP_CTR.scored(_compute_totals(TOP_CTR, Tables(spark, data_dir), run_date))


@query
def sort_by_advertiser_score(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sort all scored products by advertiser, then by CTR descending."""
    return ctr_ratio(spark, data_dir, run_date).orderBy(
        "advertiser_id", *ranking_order("ctr")
    )


@query
def top_k_per_advertiser(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each advertiser's top 20 products by views, with their ranks, without writing any output."""
    return top_k_products(view_counts(spark, data_dir, run_date), "views")


def _compute_totals(
    model: RankingModel, tables: Tables, run_date: date, event_type: str | None = None
) -> DataFrame:
    log_df = (
        tables[model.log]
        if event_type is None
        else filter_by_event_type(tables[model.log], event_type)
    )
    return product_totals(model.events(log_df), tables.advertisers, run_date)
