"""Correct published rankings by restating them from the logs and removing extra rows left by retries."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.models import TOP_CTR, TOP_PRODUCTS
from shelfrank.operators.differences import subtract_rows
from shelfrank.operators.filters import filter_active_advertisers
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import first_row_per_group
from shelfrank.operators.ranking import top_k_products, rank_for_dates
from shelfrank.schemas import RANKING_KEY
from shelfrank.settings import DEFAULT_RUN_DATE, run_dates
from shelfrank.sources.history_table import HistoryTable, collect_distinct_dates
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize, resolve_output_folder

RESTATED_DAYS = 7


def diff_rankings(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored`` view rankings into the ``recomputed`` ones.

    If a stored key has duplicates, the highest view count is used for the comparison.
    """
    old = stored.select(*RANKING_KEY, F.col("views").alias("old_views"))
    new = recomputed.select(*RANKING_KEY, F.col("views").alias("new_views"))
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*RANKING_KEY)
    compared = grouped.agg(
        F.max("old_views").alias("old_views"), F.max("new_views").alias("new_views")
    )
    is_insert = F.col("old_views").isNull()
    is_delete = F.col("new_views").isNull()
    action = F.when(is_insert, "insert").when(is_delete, "delete").otherwise("update")
    changes = compared.filter(~F.col("old_views").eqNullSafe(F.col("new_views")))
    return changes.select(
        *RANKING_KEY, action.alias("action"), "old_views", "new_views"
    )


def restate_rankings(
    table: HistoryTable,
    views: DataFrame,
    advertisers: DataFrame,
    dates: Collection[date],
) -> DataFrame:
    """Recompute the view rankings for ``dates`` from the complete log, then apply and return the changes.

    Rows of inactive advertisers are preserved, and only dates with changes are rewritten.
    """
    recomputed = rank_for_dates(TOP_PRODUCTS, views, advertisers, dates)
    changes = materialize(
        diff_rankings(
            filter_active_advertisers(table.read(dates), advertisers), recomputed
        ),
        "changes",
    )
    if changed_dates := collect_distinct_dates(changes):
        unchanged = skew_join(
            table.read(changed_dates), changes, RANKING_KEY, "left_anti"
        )
        upserts = changes.filter(F.col("action") != "delete").select(
            *RANKING_KEY, F.col("new_views").alias("views")
        )
        table.replace_dates(unchanged.unionByName(upserts), changed_dates)
    return changes


def deduplicate_and_trim_rankings(history: DataFrame) -> DataFrame:
    """Deduplicate CTR rankings by key, keeping the row with the most impressions, and trim each list to the top k."""
    deduplicated = first_row_per_group(
        history, RANKING_KEY, [F.desc("impressions"), F.desc("clicks"), F.desc("ctr")]
    )
    return top_k_products(deduplicated, TOP_CTR.score, per=["date"]).drop("rank")


def repair_history(
    history: DataFrame, repaired_table: HistoryTable, removed_table: HistoryTable
) -> None:
    """Write the repaired ``history`` to ``repaired_table`` and preserve all dropped rows in ``removed_table``.

    The dropped rows are saved first, so ``history`` may be read from the repaired table itself.
    """
    retained_rows = materialize(deduplicate_and_trim_rankings(history), "kept-rows")
    removed_table.append_missing(subtract_rows(history, retained_rows))
    repaired_table.replace_all(retained_rows)


@query
def restate_stored_rankings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the last week of view rankings in a copy of the history, and return the changes."""
    tables = Tables(spark, data_dir)
    table = RankingStore(spark, resolve_output_folder(spark, output_dir)).table(
        TOP_PRODUCTS
    )
    table.start_from(tables.history(TOP_PRODUCTS))
    dates = run_dates(run_date - timedelta(RESTATED_DAYS - 1), run_date)
    return restate_rankings(table, tables.views, tables.advertisers, dates)


@query
def repair_stored_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the CTR history and trim oversized lists, saving the removed rows to a separate table."""
    folder = resolve_output_folder(spark, output_dir)
    repaired_table, removed_table = (
        HistoryTable(spark, f"{folder}/{kind}/{TOP_CTR.table}", TOP_CTR.schema)
        for kind in ("repaired", "removed")
    )
    repair_history(
        Tables(spark, data_dir).history(TOP_CTR), repaired_table, removed_table
    )
    return repaired_table.read()
