"""Build the read service's JSON responses, ready to be loaded into a key-value cache."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.documents import (
    json_object,
    coalesce_to_empty_array,
    collect_sorted_records,
)
from shelfrank.models import MODELS, RankingModel, is_model_name, union_model_tables
from shelfrank.operators.filters import advertisers_in
from shelfrank.operators.history import (
    ADVERTISER_KEY,
    MODEL_ADVERTISER_KEY,
    latest_dates,
    filter_by_list_keys,
)
from shelfrank.operators.joins import prefilter_by_keys
from shelfrank.plans.serving.reads import recent_winners, compute_service_stats
from shelfrank.plans.serving.requests import (
    HISTORY_ENDPOINT,
    RECOMMENDATIONS_ENDPOINT,
    requests_to,
)
from shelfrank.sources.tables import Tables


def build_recommendation_responses(
    rankings: DataFrame, requested_keys: DataFrame
) -> DataFrame:
    """Build ``{"recommendations": [...]}`` for each distinct model and advertiser in ``requested_keys``.

    ``rankings`` is the union of all models' lists. A key with no ranking gets an empty list.
    Each response is a single value, so its rows must be collected into an array.
    """
    score_columns = [model.score for model in MODELS]
    items = collect_sorted_records(
        ["product_id", *score_columns],
        *[-F.col(score) for score in score_columns],
        F.col("product_id"),
    )
    item_lists = rankings.groupBy(*MODEL_ADVERTISER_KEY).agg(items.alias("items"))
    responses = requested_keys.join(item_lists, list(MODEL_ADVERTISER_KEY), "left")
    return responses.withColumn(
        "items", coalesce_to_empty_array(F.col("items"))
    ).select(
        "advertiser_id",
        "model",
        F.size("items").alias("item_count"),
        F.get("items", 0)["product_id"].alias("first_product"),
        json_object(recommendations=F.col("items")).alias("document"),
    )


def build_history_responses(
    load_history: Callable[[RankingModel], DataFrame], requests: DataFrame
) -> DataFrame:
    """Build ``{"history": {...}}`` per advertiser in ``requests``, with each model's daily top product, newest first."""
    responses = advertisers_in(requests)
    for model in MODELS:
        items = collect_sorted_records(
            ["product_id", model.score, "date"], -F.unix_date("date")
        )
        item_lists = (
            recent_winners(model, load_history(model))
            .groupBy("advertiser_id")
            .agg(items.alias(model.label))
        )
        responses = responses.join(item_lists, "advertiser_id", "left").withColumn(
            model.label, coalesce_to_empty_array(F.col(model.label))
        )
    return responses.select(
        "advertiser_id",
        *[F.size(model.label).alias(f"{model.label}_days") for model in MODELS],
        json_object(history=F.struct(*[model.label for model in MODELS])).alias(
            "document"
        ),
    )


def build_stats_response(stats: DataFrame) -> DataFrame:
    """Build ``{"advertiser_count": N}`` from the row returned by ``compute_service_stats``."""
    return stats.select(
        json_object(advertiser_count=F.col("advertiser_count")).alias("document")
    )


@query
def recommendation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON recommendation response for every requested advertiser and model."""
    tables = Tables(spark, data_dir)
    requests = requests_to(tables["api_requests"], RECOMMENDATIONS_ENDPOINT).filter(
        is_model_name(F.col("model"))
    )
    requested_keys = requests.select(*MODEL_ADVERTISER_KEY).dropna().distinct()
    histories = union_model_tables(tables.history)
    latest_keys = latest_dates(histories, MODEL_ADVERTISER_KEY).join(
        requested_keys, list(MODEL_ADVERTISER_KEY), "left_semi"
    )
    return build_recommendation_responses(
        filter_by_list_keys(
            histories, latest_keys.withColumnRenamed("latest_date", "date")
        ),
        requested_keys,
    )


@query
def history_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON seven-day history response, for both models, for every requested advertiser."""
    tables = Tables(spark, data_dir)
    requests = requests_to(tables["api_requests"], HISTORY_ENDPOINT)
    return build_history_responses(
        lambda model: prefilter_by_keys(
            tables.history(model), requests, ADVERTISER_KEY
        ),
        requests,
    )


@query
def stats_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response with the number of advertisers that the service reports."""
    return build_stats_response(
        compute_service_stats(Tables(spark, data_dir).histories())
    )
