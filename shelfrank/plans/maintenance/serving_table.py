"""Maintain a table of each advertiser's current list, so reads do not have to scan the history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.catalog import query
from shelfrank.models import TOP_CTR, RankingModel
from shelfrank.operators.history import ADVERTISER_KEY, deduplicate_entries, latest_rows
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import rank
from shelfrank.schemas import PRODUCT_KEY, conform_to_schema
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder


class ServingTable:
    """Each advertiser's latest list for one model, with one row per product."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: RankingModel,
        parts: int | None = None,
    ) -> None:
        self.score = model.score
        schema = StructType(
            [model.schema[name] for name in (*PRODUCT_KEY, model.score, "date")]
        )
        self.table = KeyedTable(spark, path, schema, ADVERTISER_KEY, parts)

    def read(self) -> DataFrame:
        """Return the current lists."""
        return self.table.read()

    def follow(self, appended_rows: DataFrame) -> None:
        """Merge rows that were appended to the history. The result is independent of order and batching.

        A newer date replaces an advertiser's list, the same date extends it, and an older
        one is ignored. Deduplication keeps each product's highest score, so replaying rows is safe.
        """

        def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return deduplicate_entries(
                latest_rows(stored.unionByName(incoming)), self.score
            )

        self.table.merge(
            conform_to_schema(appended_rows, self.table.schema), merge_latest
        )

    def replace_lists(self, ranking: DataFrame) -> None:
        """Upsert ``ranking`` by advertiser, replacing the entire stored list unless it is newer.

        The operation is idempotent, but a corrected ranking for the same date overwrites the stored one.
        """
        self.table.merge(
            conform_to_schema(ranking, self.table.schema), _select_latest_lists
        )


def _select_latest_lists(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Select each advertiser's latest list, preferring ``offered`` over ``stored`` when the dates tie."""
    date_precedence = F.unix_date("date") * 2
    combined = stored.withColumn("precedence", date_precedence).unionByName(
        offered.withColumn("precedence", date_precedence + 1)
    )
    max_precedence = combined.groupBy(*ADVERTISER_KEY).agg(
        F.max("precedence").alias("precedence")
    )
    return skew_join(
        combined, max_precedence, [*ADVERTISER_KEY, "precedence"], "left_semi"
    )


@query
def refresh_serving_table(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a serving table from the CTR history, then upsert the ranking for ``run_date`` into it."""
    tables = Tables(spark, data_dir)
    serving_table = ServingTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_top_ctr", TOP_CTR
    )
    serving_table.follow(tables.history(TOP_CTR))
    serving_table.replace_lists(rank(TOP_CTR, tables.ads, tables.advertisers, run_date))
    return serving_table.read()
