"""Request load on the read service over a one-hour sliding window."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.catalog import query
from shelfrank.functions.dates import iso_day
from shelfrank.models import is_model_name
from shelfrank.plans.serving.requests import RECOMMENDATIONS_ENDPOINT
from shelfrank.schemas import COUNT, TEXT, TIME, make_schema
from shelfrank.sources.tables import Tables
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import resolve_output_folder
from shelfrank.streaming.job import StreamJob, add_counts, batch_name

WINDOW = "1 hour"
SLIDE = "15 minutes"

CALLER_KEY = ["slot", "endpoint", "advertiser_id"]
CALLERS_SCHEMA = make_schema(
    slot=TIME, endpoint=TEXT, advertiser_id=TEXT, requests=COUNT, invalid_models=COUNT
)
LOAD_SCHEMA = make_schema(
    window_start=TIME,
    endpoint=TEXT,
    requests=COUNT,
    advertisers=COUNT,
    invalid_models=COUNT,
)


def count_calls_per_slot(requests: DataFrame) -> DataFrame:
    """Count requests and invalid model names per caller, endpoint and 15-minute slot."""
    is_invalid = (F.col("endpoint") == RECOMMENDATIONS_ENDPOINT) & ~is_model_name(
        F.col("model")
    )
    requests_with_slot = requests.withColumn(
        "slot", F.window("requested_at", SLIDE)["start"]
    )
    return requests_with_slot.groupBy(*CALLER_KEY).agg(
        F.count("*").alias("requests"), F.count_if(is_invalid).alias("invalid_models")
    )


def compute_load_per_window(caller_counts: DataFrame) -> DataFrame:
    """Count requests, distinct callers and invalid model names per endpoint and sliding window."""
    windowed = caller_counts.withColumn(
        "window_start", F.window("slot", WINDOW, SLIDE)["start"]
    )
    return windowed.groupBy("window_start", "endpoint").agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("advertiser_id").alias("advertisers"),
        F.sum("invalid_models").alias("invalid_models"),
    )


class RequestLoad(StreamJob):
    """Maintains exact counts over one-hour windows that slide every 15 minutes.

    Distinct counts are not additive, so per-caller rows are stored for each 15-minute slot,
    partitioned by day. Each batch recomputes only the windows of the affected days.
    """

    sources = ("api_requests",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.callers = VersionedTable(
            spark, f"{output_dir}/callers", CALLERS_SCHEMA, iso_day(F.col("slot"))
        )
        self.load = VersionedTable(
            spark, f"{output_dir}/load", LOAD_SCHEMA, iso_day(F.col("window_start"))
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return requests.writeStream.foreachBatch(self.apply)

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the stored caller counts, then recompute the affected windows."""
        updated_days = add_counts(
            self.callers,
            count_calls_per_slot(requests),
            CALLER_KEY,
            batch_name(batch_id),
        )
        # Windows span midnight: the previous day's windows change too, and each day's windows need the next day's data.
        window_days = _include_adjacent_days(updated_days, -1)
        load = compute_load_per_window(
            self.callers.read(_include_adjacent_days(window_days, 1))
        )
        self.load.commit(load.filter(self.load.part_of.isin(window_days)), window_days)

    def result(self) -> DataFrame:
        return self.load.read()


def _include_adjacent_days(days: Iterable[str], offset: int) -> list[str]:
    return sorted(
        {
            str(date.fromisoformat(day) + timedelta(shift))
            for day in days
            for shift in (0, offset)
        }
    )


@query
def stream_request_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log into counts of requests, callers and invalid models per one-hour sliding window."""
    return RequestLoad(spark, resolve_output_folder(spark, output_dir)).run_on(
        Tables(spark, data_dir)
    )
