"""Streaming alerts for click bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.catalog import query
from shelfrank.functions.dates import iso_day
from shelfrank.operators.click_runs import (
    MAX_GAP,
    MIN_BURST_CLICKS,
    CLICK_RUN_SCHEMA,
    is_burst,
    merge_partial_runs,
    aggregate_partial_runs,
)
from shelfrank.operators.filters import filter_by_event_type
from shelfrank.operators.joins import sieve
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import CLICK
from shelfrank.sources.keyed_table import hash_partition_label
from shelfrank.sources.tables import Tables
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import cached, resolve_output_folder
from shelfrank.streaming.job import StreamJob, batch_name

ALERTS_PREFIX = "alerts-"


class ClickBursts(StreamJob):
    """Maintains an alert table with one fully merged row for each burst seen so far.

    A late click can merge two old runs into a burst, so all runs must be retained. Short runs last
    only minutes and are partitioned by day. Bursts have unbounded duration and are hash-partitioned
    by product; those partitions form the alert table and are committed together with the others.
    Each batch reads the partitions its clicks can affect and merges runs only for its own products.
    """

    sources = ("ads_views",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.runs = VersionedTable(spark, f"{output_dir}/runs", CLICK_RUN_SCHEMA)
        self.alert_part = F.concat(
            F.lit(ALERTS_PREFIX), hash_partition_label(self.runs, PRODUCT_KEY)
        )
        self.runs.part_of = F.when(is_burst(), self.alert_part).otherwise(
            iso_day(F.col("first_at"))
        )

    def writer(self, ads: DataFrame) -> DataStreamWriter:
        return (
            filter_by_event_type(ads, CLICK)
            .select(*PRODUCT_KEY, "received_at")
            .dropna()
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of clicks into the stored runs."""
        earliest = F.col("first_at") - F.lit(MAX_GAP * MIN_BURST_CLICKS)
        latest = F.col("last_at") + F.lit(MAX_GAP)
        with cached(aggregate_partial_runs(clicks)) as partial_runs:
            partition_labels = partial_runs.select(
                F.explode(F.array(iso_day(earliest), iso_day(latest), self.alert_part))
            )
            partitions = [
                partition for (partition,) in partition_labels.distinct().collect()
            ]
            matched_runs, unmatched_runs = sieve(
                self.runs.read(partitions), partial_runs, PRODUCT_KEY
            )
            merged_runs = merge_partial_runs(matched_runs.unionByName(partial_runs))
            self.runs.commit(
                merged_runs.unionByName(unmatched_runs),
                partitions,
                batch_name(batch_id),
            )

    def result(self) -> DataFrame:
        return self.runs.read(
            [
                partition
                for partition in self.runs.parts()
                if partition.startswith(ALERTS_PREFIX)
            ]
        )


@query
def stream_click_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ad log and report every run of at least ten clicks that are at most a minute apart."""
    return ClickBursts(spark, resolve_output_folder(spark, output_dir)).run_on(
        Tables(spark, data_dir)
    )
