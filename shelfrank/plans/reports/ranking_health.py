"""Freshness and consistency checks for the published rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.models import TOP_CTR, TOP_PRODUCTS, RankingModel, union_over_models
from shelfrank.operators.history import MODEL_ADVERTISER_KEY, publication_calendar
from shelfrank.schemas import PRODUCT_KEY, RANKING_KEY
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.tables import Tables

# Each model's cumulative count column, which should never decrease from one date to the next.
VOLUME_COLUMN_BY_MODEL = {TOP_PRODUCTS: "views", TOP_CTR: "impressions"}


def compute_freshness(histories: DataFrame) -> DataFrame:
    """For each model and advertiser, compute the lag behind the table's latest date and the gaps in its history."""
    gap_days = F.coalesce(F.datediff("date", "previous_date") - 1, F.lit(0))
    date_ranges = (
        publication_calendar(histories, MODEL_ADVERTISER_KEY)
        .groupBy(*MODEL_ADVERTISER_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("latest_date"),
            F.sum(gap_days).cast("int").alias("missing_days"),
            F.max(gap_days).alias("longest_gap"),
        )
    )
    latest_date_per_model = histories.groupBy("model").agg(
        F.max("date").alias("table_date")
    )
    return date_ranges.join(F.broadcast(latest_date_per_model), "model").select(
        *MODEL_ADVERTISER_KEY,
        "first_date",
        "latest_date",
        F.datediff("table_date", "latest_date").alias("days_behind"),
        "missing_days",
        "longest_gap",
    )


def find_invalid_lists(model: RankingModel, history: DataFrame) -> DataFrame:
    """Return lists that exceed ``LIST_LENGTH``, contain duplicate products, or have a cumulative count that decreased."""
    value_columns = [name for name in model.schema.names if name not in RANKING_KEY]
    entries = history.groupBy(*RANKING_KEY).agg(
        F.count("*").alias("copies"),
        F.array_contains(
            F.array(*[F.min(name) != F.max(name) for name in value_columns]), True
        ).alias("conflicts"),
        F.max(VOLUME_COLUMN_BY_MODEL[model]).alias("volume"),
    )
    volume_decreased = F.col("volume") < F.lag("volume").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("date")
    )
    list_stats = (
        entries.withColumn("shrank", volume_decreased)
        .groupBy("advertiser_id", "date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("products"),
            F.count_if("conflicts").alias("conflicting"),
            F.count_if("shrank").alias("shrunk"),
        )
    )
    return list_stats.filter(
        (F.col("products") > LIST_LENGTH)
        | (F.col("row_count") > F.col("products"))
        | (F.col("shrunk") > 0)
    )


@query
def ranking_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's latest published date, lag and publication gaps per model."""
    return compute_freshness(Tables(spark, data_dir).histories())


@query
def check_stored_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both histories for oversized lists, duplicate keys, conflicting values and decreasing cumulative counts."""
    tables = Tables(spark, data_dir)
    return union_over_models(
        lambda model: find_invalid_lists(model, tables.history(model))
    )
