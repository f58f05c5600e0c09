"""Maintain cumulative counts per product incrementally, so a run does not have to rescan the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.events import (
    union_events,
    filter_valid_events,
    counter_sum_exprs,
)
from shelfrank.schemas import (
    COUNT,
    DAY,
    PRODUCT_KEY,
    TEXT,
    conform_to_schema,
    make_schema,
)
from shelfrank.sources.keyed_table import KeyedTable

TOTALS_SCHEMA = make_schema(
    advertiser_id=TEXT,
    product_id=TEXT,
    views=COUNT,
    impressions=COUNT,
    clicks=COUNT,
    last_date=DAY,
)


class RunningTotals:
    """Cumulative views, impressions and clicks, and the last event date, per advertiser and product.

    Inactive advertisers are included, so their totals are available as soon as they are reactivated.
    """

    def __init__(
        self, spark: SparkSession, path: str, parts: int | None = None
    ) -> None:
        self.table = KeyedTable(spark, path, TOTALS_SCHEMA, PRODUCT_KEY, parts)

    def merge(self, batch_id: str, ads: DataFrame, views: DataFrame) -> None:
        """Merge new log rows into the totals. An already merged ``batch_id`` is skipped without reading its data."""
        events = conform_to_schema(
            filter_valid_events(union_events(ads, views)).withColumnRenamed(
                "date", "last_date"
            ),
            TOTALS_SCHEMA,
        )
        self.table.merge(
            _aggregate_totals(events),
            lambda stored, incoming: _aggregate_totals(stored.unionByName(incoming)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the totals across all merged batches."""
        return self.table.read()


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*PRODUCT_KEY).agg(
        *counter_sum_exprs(df), F.max("last_date").alias("last_date")
    )
