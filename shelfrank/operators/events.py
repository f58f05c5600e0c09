"""Convert logs to events and aggregate their counters.

An *event* table is a log projected to its ids and times, plus a counter column for each
metric (views, clicks, impressions). Totals have the same counter columns, so events, totals
and rollups can all be unioned and summed in the same way.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.filters import (
    filter_active_advertisers,
    filter_by_event_type,
    filter_up_to_date,
)
from shelfrank.schemas import PRODUCT_KEY, require_columns
from shelfrank.settings import CLICK, IMPRESSION

COUNTERS = ("views", "clicks", "impressions")


def view_events(views: DataFrame) -> DataFrame:
    """Convert the view log to events that each count as one view."""
    return views.select(*_event_columns(views), F.lit(1).alias("views"))


def ad_events(ads: DataFrame) -> DataFrame:
    """Convert the ad log's clicks and impressions to events, so that one aggregation counts both."""
    return filter_by_event_type(ads, CLICK, IMPRESSION).select(
        *_event_columns(ads),
        (F.col("type") == CLICK).cast("int").alias("clicks"),
        (F.col("type") == IMPRESSION).cast("int").alias("impressions"),
    )


def union_events(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Union both logs into one event table with all three counters."""
    return (
        view_events(views)
        .unionByName(ad_events(ads), allowMissingColumns=True)
        .fillna(0, list(COUNTERS))
    )


def union_logs(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Union the raw rows of both logs, tagging each with its source ``dataset``."""
    tagged_ads = ads.withColumn("dataset", F.lit("ads_views"))
    return tagged_ads.unionByName(
        views.withColumn("dataset", F.lit("product_views")), allowMissingColumns=True
    )


def get_counter_columns(events: DataFrame) -> list[str]:
    """Return the names of the counter columns present in ``events``."""
    return [name for name in COUNTERS if name in events.columns]


def counter_sum_exprs(events: DataFrame) -> list[Column]:
    """Return a sum expression for each counter column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in get_counter_columns(events)]


def sum_counters(events: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum all counters, grouped by ``keys``."""
    return events.groupBy(*keys).agg(*counter_sum_exprs(events))


def filter_valid_events(events: DataFrame, run_date: date | None = None) -> DataFrame:
    """Keep events with a non-null advertiser, product and date, up to ``run_date`` if given. Duplicates are kept."""
    valid_events = events.filter(
        F.col("advertiser_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("date").isNotNull()
    )
    return (
        valid_events if run_date is None else filter_up_to_date(valid_events, run_date)
    )


def aggregate_by_product(
    events: DataFrame,
    advertisers: DataFrame,
    aggregates: Sequence[Column],
    run_date: date | None = None,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Aggregate valid events by active advertiser, product and any extra ``by`` columns.

    Aggregation runs before the advertiser filter, so only partial aggregates are shuffled,
    never raw log rows, even when the advertiser list is too large to broadcast.
    """
    return filter_active_advertisers(
        filter_valid_events(events, run_date)
        .groupBy(*PRODUCT_KEY, *by)
        .agg(*aggregates),
        advertisers,
    )


def product_totals(
    events: DataFrame,
    advertisers: DataFrame,
    run_date: date | None = None,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Sum all counters per product using ``aggregate_by_product``."""
    return aggregate_by_product(
        events, advertisers, counter_sum_exprs(events), run_date, by
    )


def _event_columns(log: DataFrame) -> list[str]:
    require_columns(log, *PRODUCT_KEY, "date")
    return [
        name for name in (*PRODUCT_KEY, "date", "received_at") if name in log.columns
    ]
