"""Find competitors and disjoint markets from catalogs, which have one row per advertiser and viewed product."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.components import connected_components
from shelfrank.operators.events import product_totals, view_events
from shelfrank.operators.joins import skew_join
from shelfrank.operators.similarity import find_similar_sets
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

MIN_JACCARD = Fraction(3, 10)


def find_competitors(
    catalogs: DataFrame, min_jaccard: Fraction = MIN_JACCARD
) -> DataFrame:
    """Return all advertiser pairs whose catalogs have a Jaccard similarity of at least ``min_jaccard``."""
    pairs = find_similar_sets(catalogs, "advertiser_id", "product_id", min_jaccard)
    return pairs.toDF("advertiser_a", "advertiser_b", "shared_products", "jaccard")


def assign_markets(catalogs: DataFrame) -> DataFrame:
    """Assign each advertiser to its connected component in the graph of shared products.

    Each of a product's advertisers is linked only to the one with the smallest id. This yields the same
    components as linking all pairs, with one edge per catalog entry however common the product is.
    """
    catalogs = materialize(catalogs.select(*PRODUCT_KEY), "catalogs")
    min_advertiser_ids = catalogs.groupBy("product_id").agg(
        F.min("advertiser_id").alias("target")
    )
    edges = skew_join(catalogs, min_advertiser_ids, ["product_id"]).withColumnRenamed(
        "advertiser_id", "source"
    )
    members = connected_components(edges).withColumnRenamed("node", "advertiser_id")
    groups = members.groupBy("component").agg(
        F.min("advertiser_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"]).drop("component")


def _load_catalogs(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    tables = Tables(spark, data_dir)
    return product_totals(view_events(tables.views), tables.advertisers, run_date)


@query
def similar_advertisers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find pairs of active advertisers with similar sets of viewed products."""
    return find_competitors(_load_catalogs(spark, data_dir, run_date))


@query
def advertiser_groups(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Group active advertisers into markets with disjoint product sets."""
    return assign_markets(_load_catalogs(spark, data_dir, run_date))
