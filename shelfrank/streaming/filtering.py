"""Streaming filter for the ad log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.catalog import query
from shelfrank.operators.filters import filter_active_advertisers
from shelfrank.schemas import TABLE_SCHEMAS, create_empty_df
from shelfrank.sources import folders
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder
from shelfrank.streaming.job import StreamJob


class FilteredAds(StreamJob):
    """Appends active advertisers' ad events with a non-null date to a table partitioned by event date.

    The job is stateless. Each batch is rebalanced by date, so a partition's file count depends on
    data volume rather than the number of tasks. Spark's file sink logs the files of each batch, so
    readers never see partial output from a failed batch.
    """

    sources = ("ads_views",)

    def __init__(
        self, spark: SparkSession, output_dir: str, advertisers: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.advertisers = advertisers
        self.path = f"{output_dir}/filtered_ads_views"

    def writer(self, ads: DataFrame) -> DataStreamWriter:
        filtered_ads = filter_active_advertisers(
            ads.filter(F.col("date").isNotNull()), self.advertisers
        ).hint("rebalance", "date")
        return (
            filtered_ads.writeStream.format("parquet")
            .partitionBy("date")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        schema = TABLE_SCHEMAS["ads_views"]
        if not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


@query
def stream_filtered_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ad log into a table of active advertisers' events, partitioned by event date."""
    tables = Tables(spark, data_dir)
    return FilteredAds(
        spark, resolve_output_folder(spark, output_dir), tables.advertisers
    ).run_on(tables)
