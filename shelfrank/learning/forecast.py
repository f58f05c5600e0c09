"""Forecasts of next week's views per product, using exponential smoothing over all past weeks."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import age_in_weeks
from shelfrank.learning.evaluation import report_losses
from shelfrank.operators.events import product_totals, view_events
from shelfrank.operators.sizing import spread
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize, resolve_output_folder

# Discount factor for the training loss: the weight of each week's error relative to the following week's.
RECENCY = 0.5

# Parameter grid. The first values give the naive forecast (last week's views) and are preferred in ties.
DECAYS = (0.0, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9)
LEVELS = (1.0, 0.9, 1.1, 0.8, 1.2, 0.7, 0.6)


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters: ``decay`` is each week's weight relative to the next; ``level`` scales the weighted mean."""

    decay: float
    level: float

    def forecast(self) -> Column:
        """Forecast views in the week after the run date for a row of ``weekly_views``."""
        return _rounded_forecast(
            F.lit(self.level), _weighted_mean_views(F.lit(self.decay), F.lit(-1))
        )


def weekly_views(
    views_df: DataFrame, advertisers_df: DataFrame, run_date: date
) -> DataFrame:
    """Return each viewed product's ``past_views``, ``weeks`` (a map of age to views) and next week's ``actual_views``."""
    group_cols = [age_in_weeks(run_date, F.col("date")).alias("age")]
    weekly_df = product_totals(
        view_events(views_df), advertisers_df, run_date + timedelta(7), group_cols
    )
    is_past = F.col("age") >= 0
    products_df = weekly_df.groupBy(*PRODUCT_KEY).agg(
        F.sum(F.when(is_past, F.col("views"))).alias("past_views"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.when(is_past, F.struct("age", "views"))))
        ).alias("weeks"),
        F.sum(F.when(is_past, 0).otherwise(F.col("views"))).alias("actual_views"),
    )
    return products_df.filter(F.col("past_views") > 0)


def fit_smoothing(weekly_df: DataFrame) -> SmoothingParams:
    """Grid-search in one pass for the parameters that best forecast each training week from all earlier weeks.

    Training weeks are those with at least one view; their number is small because it is bounded by the date range.
    """
    ages = sorted(
        age
        for (age,) in weekly_df.select(F.explode(F.map_keys("weeks")))
        .distinct()
        .collect()
    )
    grid_df = (
        weekly_df.groupBy(F.map_entries("weeks").alias("entries"))
        .agg(F.count("*").alias("products"))
        .transform(spread, "entries")
        .withColumn("weeks", F.map_from_entries("entries"))
        .select("*", F.explode(F.lit(ages).cast("array<long>")).alias("age"))
        .select("*", F.posexplode(F.lit(list(DECAYS))).alias("decay_no", "decay"))
        .withColumn("smoothed", _weighted_mean_views(F.col("decay"), F.col("age")))
        .select("*", F.posexplode(F.lit(list(LEVELS))).alias("level_no", "level"))
    )
    abs_error = F.abs(
        _rounded_forecast(F.col("level"), F.col("smoothed")) - _views_at(F.col("age"))
    ) * F.col("products")
    # Weekly errors are whole numbers and their weighted sum is computed in a fixed order, so the fit is deterministic.
    losses = defaultdict(float)
    for age, *param_indexes, total_error in sorted(
        grid_df.groupBy("age", "decay_no", "level_no").agg(F.sum(abs_error)).collect()
    ):
        losses[*param_indexes] += RECENCY**age * total_error
    decay_index, level_index = min(losses, key=losses.get, default=(0, 0))
    return SmoothingParams(DECAYS[decay_index], LEVELS[level_index])


def _views_at(age: Column) -> Column:
    return F.coalesce(F.col("weeks")[age], F.lit(0))


def _weighted_mean_views(decay: Column, age: Column) -> Column:
    """Return the exponentially weighted mean of views over all weeks older than ``age``."""
    earlier_weeks = F.filter(F.map_entries("weeks"), lambda week: week["key"] > age)
    weighted_views = F.transform(
        earlier_weeks, lambda week: F.pow(decay, week["key"] - age - 1) * week["value"]
    )
    return (1 - decay) * F.aggregate(weighted_views, F.lit(0.0), lambda acc, x: acc + x)


def _rounded_forecast(level: Column, smoothed_views: Column) -> Column:
    """Scale and round the forecast: the median minimizes absolute error, and the median of a count is an integer."""
    return F.rint(level * smoothed_views)


@query
def view_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual views for each product in the week after the run date.

    ``evaluation.json`` in the output folder compares the model's absolute error with two
    baselines: last week's views and one seventh of all past views.
    """
    tables = Tables(spark, data_dir)
    weekly_df = materialize(
        weekly_views(tables.views, tables.advertisers, run_date), "weekly-views"
    )
    forecasts_df = weekly_df.select(
        *PRODUCT_KEY,
        "past_views",
        _views_at(F.lit(0)).alias("last_week_views"),
        "actual_views",
        fit_smoothing(weekly_df).forecast().alias("forecast_views"),
    )
    predictions = {
        "model": F.col("forecast_views"),
        "last_week": F.col("last_week_views"),
        "seventh_of_past": F.col("past_views") / 7,
    }
    abs_errors = {
        name: F.abs(prediction - F.col("actual_views"))
        for name, prediction in predictions.items()
    }
    report_losses(forecasts_df, resolve_output_folder(spark, output_dir), **abs_errors)
    return forecasts_df
