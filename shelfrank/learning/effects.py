"""Decomposition of click-through rates into advertiser and product effects.

The model is rate = overall rate x advertiser effect x product effect. Each effect is the
ratio of observed to expected clicks, shrunk towards 1 by adding pseudo-counts to the numerator
and denominator. Advertiser and product effects are fitted by alternating updates.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.events import ad_events, product_totals
from shelfrank.operators.joins import skew_join
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

NUM_ITERATIONS = 10
# Iterations between checkpoints of the effects, which truncate lineage and limit recomputation after executor loss.
CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model holding the ``overall_rate`` and the ``advertiser_effect`` and ``product_effect`` tables."""

    overall_rate: float
    advertisers: DataFrame
    products: DataFrame

    def apply(self, pairs_df: DataFrame) -> DataFrame:
        """Add both effects and ``fitted_ctr`` to ``pairs_df``. Effects default to 1 for unseen advertisers or products."""
        joined_df = skew_join(pairs_df, self.advertisers, ["advertiser_id"], "left")
        joined_df = skew_join(joined_df, self.products, ["product_id"], "left")
        fitted_ctr = (
            self.overall_rate * F.col("advertiser_effect") * F.col("product_effect")
        )
        return joined_df.fillna(
            1.0, ["advertiser_effect", "product_effect"]
        ).withColumn("fitted_ctr", fitted_ctr)


def collapse_equivalent_products(totals_df: DataFrame) -> DataFrame:
    """Collapse products with identical counts that are exclusive to one advertiser into a row weighted by ``cases``.

    These products get the same effect in every iteration. They make up the long tail of a catalog,
    so iterations process far fewer rows and still produce the exact result.
    """
    shared_products_df = (
        totals_df.groupBy("product_id")
        .agg(F.count("*").alias("carriers"))
        .filter(F.col("carriers") > 1)
    )
    shared_product_id = F.when(
        F.col("carriers").isNotNull(), F.col("product_id")
    ).alias("if_shared")
    return (
        skew_join(totals_df, shared_products_df, ["product_id"], "left")
        .groupBy("advertiser_id", "clicks", "impressions", shared_product_id)
        .agg(F.min("product_id").alias("product_id"), F.count("*").alias("cases"))
        .drop("if_shared")
    )


def fit_effects(
    totals_df: DataFrame, passes: int = NUM_ITERATIONS, prior_clicks: float = 1.0
) -> EffectsModel:
    """Fit the effects on a materialized table of clicks and impressions per advertiser and product.

    Effects remain distributed; only the overall rate is collected to the driver.
    """
    overall_ctr = (
        totals_df.agg(F.try_divide(F.sum("clicks"), F.sum("impressions"))).first()[0]
        or 0.0
    )

    def estimate_effects(df: DataFrame, group_key: str, weight: Column) -> DataFrame:
        observed = F.sum(weight * F.col("clicks"))
        expected = F.sum(weight * F.col("impressions") * overall_ctr * F.col("effect"))
        return df.groupBy(group_key).agg(
            ((prior_clicks + observed) / (prior_clicks + expected)).alias("effect")
        )

    def estimate_product_effects(
        df: DataFrame, advertiser_effects_df: DataFrame
    ) -> DataFrame:
        return estimate_effects(
            skew_join(df, advertiser_effects_df, ["advertiser_id"]),
            "product_id",
            F.lit(1),
        )

    advertiser_effects_df = estimate_effects(
        totals_df.withColumn("effect", F.lit(1.0)), "advertiser_id", F.lit(1)
    )
    if passes > 1:
        collapsed_df = materialize(collapse_equivalent_products(totals_df), "cases")
        for iteration in range(1, passes):
            if iteration % CHECKPOINT_INTERVAL == 0:
                advertiser_effects_df = materialize(
                    advertiser_effects_df, "advertiser-effects"
                )
            joined_df = skew_join(
                collapsed_df,
                estimate_product_effects(collapsed_df, advertiser_effects_df),
                ["product_id"],
            )
            advertiser_effects_df = estimate_effects(
                joined_df, "advertiser_id", F.col("cases")
            )
    advertiser_effects_df = materialize(advertiser_effects_df, "advertiser-effects")
    product_effects_df = estimate_product_effects(
        totals_df, advertiser_effects_df
    ).toDF("product_id", "product_effect")
    return EffectsModel(
        overall_ctr,
        advertiser_effects_df.toDF("advertiser_id", "advertiser_effect"),
        product_effects_df,
    )


@query
def ctr_product_effects(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose each click-through rate into an advertiser effect and a product effect."""
    tables = Tables(spark, data_dir)
    totals_df = product_totals(ad_events(tables.ads), tables.advertisers, run_date)
    training_df = materialize(totals_df.filter(F.col("impressions") > 0), "ad-totals")
    return (
        fit_effects(training_df)
        .apply(training_df)
        .select(*PRODUCT_KEY, "advertiser_effect", "product_effect", "fitted_ctr")
    )
