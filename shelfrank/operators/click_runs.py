"""Detect rapid runs of clicks on a product, a sign of bots inflating its click-through rate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.schemas import COUNT, PRODUCT_KEY, TEXT, TIME, make_schema

# Maximum gap between clicks in a run, and minimum number of clicks for a run to count as a burst.
MAX_GAP = timedelta(seconds=60)
MIN_BURST_CLICKS = 10

CLICK_RUN_SCHEMA = make_schema(
    advertiser_id=TEXT, product_id=TEXT, first_at=TIME, last_at=TIME, clicks=COUNT
)


def aggregate_partial_runs(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into one partial run per product and minute.

    Clicks in the same ``MAX_GAP`` tumbling window always belong to the same run, so even a
    million bot clicks are pre-aggregated before the shuffle, to at most 1,440 rows a day.
    """
    minute_window = F.window("received_at", f"{MAX_GAP.seconds} seconds")
    partial_runs = clicks.groupBy(*PRODUCT_KEY, minute_window).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("clicks"),
    )
    return partial_runs.select(*CLICK_RUN_SCHEMA.names)


def merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge each product's partial runs that overlap or are within ``MAX_GAP`` of each other into complete runs."""
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("first_at")
    prev_end = F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partial_runs.withColumn(
        "starts_run",
        prev_end.isNull() | (F.col("first_at") > prev_end + F.lit(MAX_GAP)),
    )
    runs = flagged.withColumn("run", F.count_if("starts_run").over(window)).groupBy(
        *PRODUCT_KEY, "run"
    )
    return runs.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("clicks").alias("clicks"),
    ).drop("run")


def is_burst() -> Column:
    """Check whether a complete run has enough clicks to count as a burst."""
    return F.col("clicks") >= MIN_BURST_CLICKS
