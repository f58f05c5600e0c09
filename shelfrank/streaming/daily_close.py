"""Daily totals per advertiser as of each day's run, with late rows written to a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.catalog import query
from shelfrank.functions.dates import iso_day, run_start, week_start
from shelfrank.operators.events import union_logs
from shelfrank.operators.filters import filter_active_advertisers, filter_by_event_type
from shelfrank.schemas import COUNT, DAY, TEXT, TIME, make_schema
from shelfrank.session import run_concurrently
from shelfrank.settings import CLICK, IMPRESSION
from shelfrank.sources.tables import Tables
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import resolve_output_folder
from shelfrank.streaming.job import StreamJob, add_counts, batch_name

DAILY_KEY = ["advertiser_id", "date"]
DAILY_TOTALS_SCHEMA = make_schema(
    advertiser_id=TEXT,
    date=DAY,
    views=COUNT,
    impressions=COUNT,
    clicks=COUNT,
    late_rows=COUNT,
)
LATE_ROWS_SCHEMA = make_schema(
    dataset=TEXT,
    advertiser_id=TEXT,
    product_id=TEXT,
    type=TEXT,
    date=DAY,
    received_at=TIME,
)


class DailyClose(StreamJob):
    """Aggregates both logs by active advertiser and day, and writes late rows to ``late_rows``.

    A row is late if it was received after its day's run started, or if ``received_at`` is null.
    Lateness depends only on the row, not on processing time. The totals table is the job's
    only state, and each batch rewrites only the weekly partitions it has rows for.
    """

    sources = ("ads_views", "product_views")

    def __init__(
        self, spark: SparkSession, output_dir: str, advertisers: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.advertisers = advertisers
        self.totals = VersionedTable(
            spark,
            f"{output_dir}/daily_totals",
            DAILY_TOTALS_SCHEMA,
            iso_day(week_start(F.col("date"))),
        )

    def writer(self, ads: DataFrame, views: DataFrame) -> DataStreamWriter:
        events = union_logs(filter_by_event_type(ads, CLICK, IMPRESSION), views).dropna(
            subset=DAILY_KEY
        )
        is_late = F.col("received_at").isNull() | (
            F.col("received_at") > run_start(F.col("date"))
        )
        return events.withColumn("is_late", is_late).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to both tables. Both writes are idempotent, so a failure between them is safe."""
        run_concurrently(
            self.spark,
            lambda: self._set_aside(events, batch_id),
            lambda: self._add_to_totals(events, batch_id),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def late_rows(self) -> DataFrame:
        """Return the late rows recorded so far, as they were logged."""
        return (
            self.spark.read.schema(LATE_ROWS_SCHEMA)
            .parquet(f"{self.output_dir}/late_rows")
            .select(*LATE_ROWS_SCHEMA.names)
        )

    def _set_aside(self, events: DataFrame, batch_id: int) -> None:
        late_events = filter_active_advertisers(
            events.filter("is_late"), self.advertisers
        ).select(*LATE_ROWS_SCHEMA.names)
        late_events.hint("rebalance").write.parquet(
            f"{self.output_dir}/late_rows/batch={batch_id}", mode="overwrite"
        )

    def _add_to_totals(self, events: DataFrame, batch_id: int) -> None:
        is_on_time = ~F.col("is_late")
        counts = events.groupBy(*DAILY_KEY).agg(
            F.count_if(is_on_time & (F.col("dataset") == "product_views")).alias(
                "views"
            ),
            F.count_if(is_on_time & (F.col("type") == IMPRESSION)).alias("impressions"),
            F.count_if(is_on_time & (F.col("type") == CLICK)).alias("clicks"),
            F.count_if("is_late").alias("late_rows"),
        )
        add_counts(
            self.totals,
            filter_active_advertisers(counts, self.advertisers),
            DAILY_KEY,
            batch_name(batch_id),
        )


@query
def stream_daily_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both logs into daily totals per advertiser, using each day's run time as the cutoff."""
    tables = Tables(spark, data_dir)
    return DailyClose(
        spark, resolve_output_folder(spark, output_dir), tables.advertisers
    ).run_on(tables)
