"""Rankings updated after every micro-batch instead of once a day."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfrank.catalog import query
from shelfrank.models import TOP_CTR, TOP_PRODUCTS, RankingModel
from shelfrank.operators.events import sum_counters, filter_valid_events
from shelfrank.operators.filters import filter_active_advertisers
from shelfrank.operators.history import ADVERTISER_KEY
from shelfrank.operators.ranking import top_k_products
from shelfrank.plans.maintenance.serving_table import ServingTable
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import cached, resolve_output_folder
from shelfrank.streaming.job import StreamJob


class LiveRanking(StreamJob):
    """Maintains a ranking table from per-product totals held in Spark's state store.

    Each batch contains the updated totals of the changed products, so replays are idempotent and
    only the affected advertisers are re-ranked. Events dated after ``run_date`` are ignored if it
    is given. An advertiser activated later is counted only from that point; use a new output
    folder to backfill its history.
    """

    model: RankingModel

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        advertisers: DataFrame,
        run_date: date | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.advertisers = advertisers
        self.run_date = run_date
        fields = [field for field in self.model.schema if field.name != "date"]
        schema = StructType([*fields, StructField("rank", IntegerType())])
        self.ranking = KeyedTable(
            spark, f"{output_dir}/ranking", schema, ADVERTISER_KEY
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        totals = sum_counters(
            filter_active_advertisers(
                filter_valid_events(self.model.events(log), self.run_date),
                self.advertisers,
            ),
            PRODUCT_KEY,
        )
        return totals.writeStream.outputMode("update").foreachBatch(self.apply)

    @abstractmethod
    def apply(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Update the rankings from a micro-batch of updated product totals."""

    def result(self) -> DataFrame:
        return self.ranking.read()


class LiveTopProducts(LiveRanking):
    """Maintains each active advertiser's most viewed products.

    View counts only increase, so a product can enter the top k only in a batch that changes its count.
    Each batch therefore ranks the stored top k and the changed products, not the whole catalog.
    """

    model = TOP_PRODUCTS
    sources = (model.log,)

    def apply(self, updated_totals: DataFrame, batch_id: int) -> None:
        def rerank(stored: DataFrame, new: DataFrame) -> DataFrame:
            candidates = stored.drop("rank").unionByName(new)
            return top_k_products(
                candidates.groupBy(*PRODUCT_KEY).agg(F.max("views").alias("views")),
                "views",
            )

        self.ranking.merge(updated_totals, rerank)


class LiveTopCtr(LiveRanking):
    """Maintains each active advertiser's top products by click-through rate.

    Rates can also decrease, so a product with no new events can enter the top k. All product rates
    are therefore stored by advertiser, and each affected advertiser is re-ranked over all its products.
    """

    model = TOP_CTR
    sources = (model.log,)

    @cached_property
    def rates(self) -> KeyedTable:
        """Table of counts and click-through rates for all products eligible for ranking."""
        schema = StructType(
            [field for field in self.ranking.schema if field.name != "rank"]
        )
        return KeyedTable(
            self.spark, f"{self.output_dir}/rates", schema, ADVERTISER_KEY
        )

    def apply(self, updated_totals: DataFrame, batch_id: int) -> None:
        with cached(updated_totals):
            updated_rates = self.model.scored(updated_totals)
            self.rates.merge(updated_rates, partial(_upsert, key=PRODUCT_KEY))
            rankings = top_k_products(
                self.rates.read_keys(updated_rates), self.model.score
            )
            self.ranking.merge(rankings, partial(_upsert, key=ADVERTISER_KEY))


def _upsert(stored: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    return stored.join(new, list(key), "left_anti").unionByName(new)


class LatestRankings(StreamJob):
    """Streams rows appended to a ranking history table and maintains each advertiser's latest ranking."""

    def __init__(
        self, spark: SparkSession, output_dir: str, model: RankingModel = TOP_PRODUCTS
    ) -> None:
        super().__init__(spark, output_dir)
        self.sources = (model.table,)
        self.serving = ServingTable(spark, f"{output_dir}/current_{model.label}", model)

    def writer(self, history: DataFrame) -> DataStreamWriter:
        return history.writeStream.foreachBatch(self.apply)

    def apply(self, history_batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of history rows into the serving table."""
        self.serving.follow(history_batch)

    def result(self) -> DataFrame:
        return self.serving.read()


@query
def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the view log and maintain each active advertiser's 20 most viewed products."""
    tables = Tables(spark, data_dir)
    return LiveTopProducts(
        spark, resolve_output_folder(spark, output_dir), tables.advertisers, run_date
    ).run_on(tables)


@query
def stream_top_ctr(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the ad log and maintain each active advertiser's top 20 products by click-through rate."""
    tables = Tables(spark, data_dir)
    job = LiveTopCtr(
        spark, resolve_output_folder(spark, output_dir), tables.advertisers, run_date
    )
    return job.run_on(tables).drop("rank")


@query
def stream_latest_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the history of view rankings into a serving table with each advertiser's latest ranking."""
    return LatestRankings(spark, resolve_output_folder(spark, output_dir)).run_on(
        Tables(spark, data_dir)
    )
