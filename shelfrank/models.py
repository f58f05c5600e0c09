"""The two recommendation models: their input logs, scoring logic and output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.rates import click_through_rate
from shelfrank.operators.events import ad_events, view_events
from shelfrank.schemas import PRODUCT_KEY, RANKING_KEY, TABLE_SCHEMAS


@dataclass(frozen=True)
class RankingModel:
    """A model for ranking an advertiser's products.

    ``events`` converts the table named ``log``, which must have ``log_columns``, into an event table.
    ``scored`` filters the event totals to products eligible for ranking, with the column named by ``score``.
    Rankings are published to ``table`` and appear in history responses under ``label``.
    """

    name: str
    label: str
    log: str
    log_columns: tuple[str, ...]
    table: str
    score: str
    events: Callable[[DataFrame], DataFrame]
    scored: Callable[[DataFrame], DataFrame]

    @property
    def schema(self) -> StructType:
        """The schema of the published ranking table."""
        return TABLE_SCHEMAS[self.table]


def _filter_viewed(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("views") > 0)


def _score_by_ctr(totals: DataFrame) -> DataFrame:
    return totals.filter((F.col("clicks") > 0) & (F.col("impressions") > 0)).withColumn(
        "ctr", click_through_rate()
    )


TOP_PRODUCTS = RankingModel(
    name="TopProducts",
    label="top_products",
    log="product_views",
    log_columns=("advertiser_id", "product_id", "date"),
    table="top_products",
    score="views",
    events=view_events,
    scored=_filter_viewed,
)
TOP_CTR = RankingModel(
    name="TopCTR",
    label="top_ctr",
    log="ads_views",
    log_columns=("advertiser_id", "product_id", "type", "date"),
    table="top_ctr_products",
    score="ctr",
    events=ad_events,
    scored=_score_by_ctr,
)
MODELS = (TOP_PRODUCTS, TOP_CTR)
MEASURES = StructType(
    [
        field
        for model in MODELS
        for field in model.schema
        if field.name not in RANKING_KEY
    ]
)


def get_model_by_name(name: str) -> RankingModel:
    """Return the model with exactly this name, or raise ``ValueError``."""
    for model in MODELS:
        if model.name == name:
            return model
    raise ValueError(
        f"Unknown model {name!r}; choose from {[model.name for model in MODELS]}"
    )


def is_model_name(name: Column) -> Column:
    """Check whether a value exactly matches a model name. Null evaluates to false."""
    return name.isNotNull() & name.isin([model.name for model in MODELS])


def union_over_models(build_df: Callable[[RankingModel], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for each model, with a leading ``model`` column."""
    return reduce(
        DataFrame.unionByName,
        [
            build_df(model).select(F.lit(model.name).alias("model"), "*")
            for model in MODELS
        ],
    )


def union_rankings(get_ranking: Callable[[RankingModel], DataFrame]) -> DataFrame:
    """Union both models' rankings into one table of model, advertiser_id, product_id, score and date."""
    return union_over_models(
        lambda model: get_ranking(model).select(
            "advertiser_id",
            "product_id",
            F.col(model.score).cast("double").alias("score"),
            "date",
        )
    )


def union_model_tables(
    get_table: Callable[[RankingModel], DataFrame],
    models: Sequence[RankingModel] = MODELS,
) -> DataFrame:
    """Union the models' tables with a leading ``model`` column, filling missing ``MEASURES`` with null."""

    def align_schema(model: RankingModel) -> DataFrame:
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in MEASURES
            if field not in model.schema
        }
        df = get_table(model).withColumns({"model": F.lit(model.name), **null_columns})
        return df.select("model", *PRODUCT_KEY, *MEASURES.names, "date")

    return reduce(DataFrame.unionByName, map(align_schema, models))
