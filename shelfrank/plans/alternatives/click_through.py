"""Click-through rate (CTR) rankings that handle small samples, bot traffic and short lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.rates import wilson_lower_bound
from shelfrank.models import TOP_CTR
from shelfrank.operators.click_runs import (
    is_burst,
    merge_partial_runs,
    aggregate_partial_runs,
)
from shelfrank.operators.events import ad_events, filter_valid_events, product_totals
from shelfrank.operators.filters import filter_by_event_type
from shelfrank.operators.numbering import first_row_per_group, top_k
from shelfrank.operators.ranking import top_k_products, build_all_ranked_lists
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import CLICK, DEFAULT_RUN_DATE, LIST_LENGTH
from shelfrank.sources.tables import Tables


def rank_by_wilson_bound(ad_totals: DataFrame) -> DataFrame:
    """Return the top products by the Wilson lower bound of their CTR at 95% confidence."""
    scored_df = TOP_CTR.scored(ad_totals).select(
        *PRODUCT_KEY, "clicks", "impressions", wilson_lower_bound().alias("lower_bound")
    )
    return top_k_products(scored_df, "lower_bound")


def rank_excluding_bursts(
    ads: DataFrame, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Rank products by CTR excluding click bursts, and report the excluded count as ``burst_clicks``."""
    timestamped_clicks = filter_valid_events(
        filter_by_event_type(ads, CLICK), run_date
    ).filter(F.col("received_at").isNotNull())
    bursts = merge_partial_runs(aggregate_partial_runs(timestamped_clicks)).filter(
        is_burst()
    )
    burst_totals = bursts.groupBy(*PRODUCT_KEY).agg(
        F.sum("clicks").alias("burst_clicks")
    )
    totals = product_totals(ad_events(ads), advertisers, run_date).join(
        burst_totals, PRODUCT_KEY, "left"
    )
    adjusted_totals = totals.fillna(0, ["burst_clicks"]).withColumn(
        "clicks", F.col("clicks") - F.col("burst_clicks")
    )
    return top_k_products(TOP_CTR.scored(adjusted_totals), TOP_CTR.score)


def fill_with_most_viewed(rankings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Merge and deduplicate both models' rankings, with top CTR products first and most viewed products after."""
    sort_order = [F.desc(F.col("model") == TOP_CTR.name), "model_rank"]
    deduplicated_df = first_row_per_group(
        rankings.withColumnRenamed("rank", "model_rank"), PRODUCT_KEY, sort_order
    )
    return top_k(deduplicated_df, ["advertiser_id"], sort_order, k).select(
        "advertiser_id", "rank", "product_id", "model"
    )


@query
def confident_top_ctr(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank by the lower confidence bound of CTR, so that small-sample outliers do not outrank established products."""
    tables = Tables(spark, data_dir)
    return rank_by_wilson_bound(
        product_totals(ad_events(tables.ads), tables.advertisers, run_date)
    )


@query
def burst_free_top_ctr(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank by CTR after filtering out click bursts typical of bot traffic."""
    tables = Tables(spark, data_dir)
    return rank_excluding_bursts(tables.ads, tables.advertisers, run_date)


@query
def topped_up_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each advertiser's CTR ranking, padded to 20 entries with its most viewed products."""
    return fill_with_most_viewed(
        build_all_ranked_lists(Tables(spark, data_dir), run_date)
    )
