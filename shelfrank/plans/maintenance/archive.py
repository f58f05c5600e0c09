"""Archive ranking rows that fall outside the serving retention window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.dates import window_start_date
from shelfrank.models import MODELS, RankingModel, union_over_models
from shelfrank.operators.history import recent_rows, with_latest_date
from shelfrank.session import map_concurrently
from shelfrank.sources.history_table import HistoryTable
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder


def get_expired_rows(history: DataFrame) -> DataFrame:
    """Return rows older than each advertiser's latest week of data. That week is retained regardless of age."""
    is_expired = F.col("date") < window_start_date(F.col("latest_date"))
    return with_latest_date(history).filter(is_expired).select(*history.columns)


def archive_expired_rows(
    history: DataFrame, live_table: HistoryTable, archive_table: HistoryTable
) -> None:
    """Overwrite ``live_table`` with each advertiser's latest week and append older rows to ``archive_table``.

    ``history`` may be read from the live table itself. The archive is written first and only missing
    rows are appended, so an interrupted or repeated run neither loses nor duplicates rows.
    """
    archive_table.append_missing(get_expired_rows(history))
    live_table.replace_all(recent_rows(history))


def build_retention_report(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the retention start date and the live and archived row counts for each advertiser."""
    is_live = F.col("is_live")
    rows = live.withColumn("is_live", F.lit(True)).unionByName(
        archive.withColumn("is_live", F.lit(False))
    )
    return rows.groupBy("advertiser_id").agg(
        window_start_date(F.max("date")).alias("keep_from"),
        F.count_if(is_live).alias("kept_rows"),
        F.count_if(~is_live).alias("archived_rows"),
    )


@query
def prune_ranking_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both ranking histories into live and archive tables, and report the row counts of each."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    live = RankingStore(spark, f"{folder}/live")
    archive = RankingStore(spark, f"{folder}/archive")

    def prune_model(model: RankingModel) -> None:
        archive_expired_rows(
            tables.history(model), live.table(model), archive.table(model)
        )

    map_concurrently(spark, prune_model, MODELS)
    return union_over_models(
        lambda model: build_retention_report(
            live.table(model).read(), archive.table(model).read()
        )
    )
