"""Click probability model for product impressions.

The observed CTR of each advertiser-product pair is shrunk towards a prior predicted by the
advertiser and product effects. Sparse pairs are shrunk the most, and new products use the
prior alone. The prior weight is tuned on the last training week.
"""

import json
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import age_in_weeks
from shelfrank.functions.rates import log_loss, capped_clicks
from shelfrank.learning.effects import EffectsModel, fit_effects
from shelfrank.learning.evaluation import report_losses
from shelfrank.operators.events import ad_events, aggregate_by_product
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.session import map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources import folders
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize, resolve_output_folder

# Grid of candidate weights, in pseudo-impressions, for the CTR predicted by the effects model.
PRIOR_WEIGHTS = (40.0, 20.0, 80.0, 10.0, 160.0, 5.0, 320.0, 1000.0)
EFFECT_PRIOR_CLICKS = 10.0
# Predictions are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ClickModel:
    """Blends per-pair click and impression counts (``records``) with an ``effects`` prior weighted by ``prior_weight``."""

    effects: EffectsModel
    records: DataFrame
    prior_weight: float

    def evidence(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``past_clicks``, ``past_impressions`` and ``fitted_ctr`` to advertiser-product pairs."""
        history_df = self.records.select(
            *PRODUCT_KEY,
            F.col("clicks").alias("past_clicks"),
            F.col("impressions").alias("past_impressions"),
        )
        return self.effects.apply(
            pairs_df.join(history_df, PRODUCT_KEY, "left").fillna(
                0, ["past_clicks", "past_impressions"]
            )
        )

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``predicted_ctr`` to advertiser-product pairs, including those unseen in training."""
        return self.evidence(pairs_df).select(
            *pairs_df.columns, _blended_ctr(self.prior_weight).alias("predicted_ctr")
        )

    def save(self, path: str) -> None:
        """Save the model as three Parquet tables and a JSON parameter file, so it can score without the logs."""
        spark = self.records.sparkSession
        tables = {
            "advertisers": self.effects.advertisers,
            "products": self.effects.products,
            "records": self.records,
        }
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{path}/{name}", mode="overwrite"),
            tables,
        )
        parameters = {
            "overall_rate": self.effects.overall_rate,
            "prior_weight": self.prior_weight,
        }
        folders.write_line(spark, f"{path}/parameters.json", json.dumps(parameters))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Load a model written by ``save``."""
        parameters = json.loads(folders.read_line(spark, f"{path}/parameters.json"))
        paths = [f"{path}/{name}" for name in ("advertisers", "products", "records")]
        advertisers_df, products_df, history_df = map_concurrently(
            spark, lambda table_path: spark.read.parquet(table_path), paths
        )
        return cls(
            EffectsModel(parameters["overall_rate"], advertisers_df, products_df),
            history_df,
            parameters["prior_weight"],
        )


def totals_by_period(
    ads_df: DataFrame, advertisers_df: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate each pair's clicks and impressions into columns for four periods in a single scan.

    ``training`` covers all dates through ``run_date`` and is split into ``tuning`` (its last
    week) and ``earlier`` (the rest). ``test`` is the week after ``run_date``.
    """
    age = age_in_weeks(run_date, F.col("date"))
    period_filters = {
        "training": age >= 0,
        "tuning": age == 0,
        "earlier": age > 0,
        "test": age < 0,
    }
    agg_exprs = [
        F.sum(F.when(in_period, F.col(metric)).otherwise(0)).alias(f"{period}_{metric}")
        for period, in_period in period_filters.items()
        for metric in ("impressions", "clicks")
    ]
    return aggregate_by_product(
        ad_events(ads_df), advertisers_df, agg_exprs, run_date + timedelta(7)
    )


def select_period_totals(period: str, totals_df: DataFrame) -> DataFrame:
    """Select one period's impressions and clicks from ``totals_by_period``, dropping pairs with no impressions."""
    metric_cols = [
        F.col(f"{period}_{metric}").alias(metric)
        for metric in ("impressions", "clicks")
    ]
    return totals_df.select(*PRODUCT_KEY, *metric_cols).filter(F.col("impressions") > 0)


def fit_click_model(totals_df: DataFrame) -> ClickModel:
    """Fit the model on the training period of a materialized ``totals_by_period``. The test period is never read."""

    def fit_period(period: str) -> ClickModel:
        history_df = select_period_totals(period, totals_df).withColumn(
            "clicks", capped_clicks()
        )
        return ClickModel(
            fit_effects(history_df, passes=1, prior_clicks=EFFECT_PRIOR_CLICKS),
            history_df,
            PRIOR_WEIGHTS[0],
        )

    tuning_model, final_model = map_concurrently(
        totals_df.sparkSession, fit_period, ["earlier", "training"]
    )
    tuning_df = tuning_model.evidence(select_period_totals("tuning", totals_df))
    losses = tuning_df.agg(
        *[F.sum(log_loss(_blended_ctr(weight))) for weight in PRIOR_WEIGHTS]
    ).first()
    _, best_weight = min(
        zip(losses, PRIOR_WEIGHTS), key=lambda candidate: candidate[0] or 0.0
    )
    return ClickModel(final_model.effects, final_model.records, best_weight)


def _blended_ctr(prior_weight: float) -> Column:
    return _clip_probability(
        (F.col("past_clicks") + prior_weight * F.col("fitted_ctr"))
        / (F.col("past_impressions") + prior_weight)
    )


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )


@query
def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the click probability model, then evaluate it on the week after the run date.

    ``evaluation.json`` in the output folder compares the model's log loss with a baseline
    that always predicts the overall training CTR.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    totals_df = materialize(
        totals_by_period(tables.ads, tables.advertisers, run_date), "ad-totals"
    )
    fit_click_model(totals_df).save(f"{output_path}/model")
    model = ClickModel.load(spark, f"{output_path}/model")
    predictions_df = materialize(
        model.predict(select_period_totals("test", totals_df)), "predictions"
    )
    overall_ctr = totals_df.agg(
        _clip_probability(
            F.try_divide(F.sum("training_clicks"), F.sum("training_impressions"))
        )
    ).first()[0]
    report_losses(
        predictions_df,
        output_path,
        model=log_loss(F.col("predicted_ctr")),
        overall_rate=log_loss(F.lit(overall_ctr)),
    )
    return predictions_df
