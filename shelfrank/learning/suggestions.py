"""Recommend products that an advertiser does not show yet but similar advertisers do.

Advertisers are grouped into communities by label propagation over their shared products,
and are recommended the products popular in their community. There are no pairwise advertiser
or product comparisons, so the cost scales only with the number of catalog entries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.events import product_totals, view_events
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import (
    ranking_order,
    replicate_rows,
    first_row_per_group,
    number_within,
)
from shelfrank.operators.ranking import top_k_products
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

NUM_SUGGESTIONS = 10
PROPAGATION_ITERATIONS = 2
GLOBAL_RANKING_KEY = "overall"

# Interest is log1p(views) as a fixed-point integer in thousandths, so its sums do not depend on row order.
INTEREST_UNIT = 1000


def communities(
    catalogs: DataFrame, num_iterations: int = PROPAGATION_ITERATIONS
) -> DataFrame:
    """Assign a ``community`` to every advertiser that shares a product with another.

    ``catalogs`` must be materialized and have an ``interest`` column. Each shared product is
    initially labelled with its highest-traffic advertiser. Advertisers and products then
    alternately adopt the label with the highest total interest among their edges.
    """
    traffic = catalogs.groupBy("advertiser_id").agg(F.sum("views").alias("traffic"))
    by_product = skew_join(catalogs, traffic, ["advertiser_id"]).groupBy("product_id")
    seed_labels = by_product.agg(
        F.max(F.struct("traffic", "advertiser_id"))["advertiser_id"].alias("community"),
        F.count("*").alias("carriers"),
    )
    seed_labels = seed_labels.filter(F.col("carriers") > 1).drop("carriers")
    shared_products = materialize(
        skew_join(catalogs.drop("views"), seed_labels, ["product_id"]),
        "shared-products",
    )

    def assign_labels(labelled_edges: DataFrame, node_col: str) -> DataFrame:
        votes = labelled_edges.groupBy(node_col, "community").agg(
            F.sum("interest").alias("votes")
        )
        return first_row_per_group(
            votes, [node_col], [F.desc("votes"), "community"]
        ).drop("votes")

    advertiser_labels = assign_labels(shared_products, "advertiser_id")
    edges = shared_products.drop("community")
    for _ in range(num_iterations - 1):
        product_labels = assign_labels(
            skew_join(edges, advertiser_labels, ["advertiser_id"]), "product_id"
        )
        advertiser_labels = assign_labels(
            skew_join(edges, product_labels, ["product_id"]), "advertiser_id"
        )
    return advertiser_labels


def charts(catalogs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rank products per community and globally, returning the ranking key (``chart``), ``score`` and rank (``place``).

    A community score is 1 plus the members' total interest in the product. A global score is based
    on views and stays below 1, so the global ranking only acts as a fallback.
    """
    by_community = skew_join(catalogs, memberships, ["advertiser_id"]).groupBy(
        _community_ranking_key(), "product_id"
    )
    community_scores = by_community.agg(
        (1 + F.sum("interest") / INTEREST_UNIT).alias("score")
    )
    by_product = catalogs.groupBy(
        F.lit(GLOBAL_RANKING_KEY).alias("chart"), "product_id"
    )
    global_scores = by_product.agg(
        (F.sum("views") / (F.sum("views") + 1)).alias("score")
    )
    ranked = number_within(
        materialize(community_scores.unionByName(global_scores), "charts"),
        ["chart"],
        ranking_order("score"),
        "place",
    )
    return ranked.withColumn("place", F.col("place").cast("long"))


def suggest_products(view_totals: DataFrame, k: int = NUM_SUGGESTIONS) -> DataFrame:
    """Return each advertiser's top ``k`` products that only others have views for, with ``rank`` and ``score``.

    The best products missing from an advertiser's catalog must be in the top (catalog size + ``k``)
    of its community or global ranking (see ``charts``), so limiting candidates to that depth is exact.
    """
    interest = F.round(F.log1p("views") * INTEREST_UNIT).cast("long")
    catalogs = materialize(view_totals.withColumn("interest", interest), "catalogs")
    memberships = materialize(communities(catalogs), "communities")

    catalog_sizes = (
        catalogs.groupBy("advertiser_id")
        .agg(F.count("*").alias("size"))
        .join(memberships, "advertiser_id", "left")
    )
    ranking_keys = F.array_compact(
        F.array(_community_ranking_key(), F.lit(GLOBAL_RANKING_KEY))
    )
    advertiser_rankings = catalog_sizes.select(
        "advertiser_id", "size", F.explode(ranking_keys).alias("chart")
    )
    rank_lookups = replicate_rows(advertiser_rankings, F.col("size") + k, "place")
    candidates = skew_join(
        rank_lookups, charts(catalogs, memberships), ["chart", "place"]
    )
    new_products = (
        candidates.groupBy(*PRODUCT_KEY)
        .agg(F.max("score").alias("score"))
        .join(catalogs, PRODUCT_KEY, "left_anti")
    )
    return top_k_products(new_products, "score", k).select(
        "advertiser_id", "rank", "product_id", "score"
    )


def _community_ranking_key() -> Column:
    """Build a community's ranking key. Labels are advertiser ids, so the prefix avoids a collision with the global key."""
    return F.concat(F.lit("community "), "community").alias("chart")


@query
def suggest_new_products(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest ten products that each advertiser does not show yet, based on similar catalogs."""
    tables = Tables(spark, data_dir)
    return suggest_products(
        product_totals(view_events(tables.views), tables.advertisers, run_date)
    )
