"""Individual read service responses as JSON strings, for use by a web handler or the CLI."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models import (
    RankingModel,
    get_model_by_name,
    union_rankings,
    union_model_tables,
)
from shelfrank.operators.filters import filter_by_advertiser
from shelfrank.operators.history import filter_to_max_date
from shelfrank.plans.serving.documents import (
    build_history_responses,
    build_recommendation_responses,
    build_stats_response,
)
from shelfrank.plans.serving.reads import compute_service_stats
from shelfrank.sources import folders
from shelfrank.sources.store import RankingStore


@dataclass(frozen=True)
class ReadService:
    """Serves responses from the ranking tables in ``store``, backed by either Parquet or a database."""

    store: RankingStore

    def __post_init__(self) -> None:
        if self.store.database is None and not folders.exists(
            self.store.spark, self.store.path
        ):
            raise FileNotFoundError(f"Nothing has been published to {self.store.path}")

    def recommendations(self, advertiser_id: str, model_name: str) -> str:
        """Return the advertiser's latest ranking, empty if there is none. Raise ``ValueError`` for an unknown model."""
        model = get_model_by_name(model_name)
        latest_df = union_model_tables(
            lambda model: filter_to_max_date(self._rows(model, advertiser_id)), [model]
        )
        request_df = self._asked(advertiser_id).withColumn("model", F.lit(model.name))
        return build_recommendation_responses(latest_df, request_df).first().document

    def history(self, advertiser_id: str) -> str:
        """Return the advertiser's top product per day over its last seven days, for both models."""
        return (
            build_history_responses(
                lambda model: self._rows(model, advertiser_id),
                self._asked(advertiser_id),
            )
            .first()
            .document
        )

    def stats(self) -> str:
        """Return the number of advertisers served."""
        return (
            build_stats_response(compute_service_stats(union_rankings(self._rows)))
            .first()
            .document
        )

    def _rows(self, model: RankingModel, advertiser_id: str | None = None) -> DataFrame:
        return filter_by_advertiser(self.store.table(model).read(), advertiser_id)

    def _asked(self, advertiser_id: str) -> DataFrame:
        return self.store.spark.range(1).select(
            F.lit(advertiser_id).alias("advertiser_id")
        )
