"""Query ranking history, where "latest" always means each advertiser's own latest date.

A deactivated advertiser keeps its last ranking, so the table's global maximum date cannot
be used. Latest dates are computed with a two-phase aggregation and joined back, because a
window partitioned by advertiser would pull all of its rows into one task.

``keys`` lists the columns that identify whose history a row belongs to: the advertiser in
a single table, or the model and the advertiser when both tables are unioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.dates import window_start_date
from shelfrank.operators.joins import skew_join, prefiltered_join
from shelfrank.operators.numbering import (
    ranking_order,
    first_row_per_group,
    number_within,
)
from shelfrank.settings import HISTORY_DAYS

ADVERTISER_KEY = ("advertiser_id",)
MODEL_ADVERTISER_KEY = ("model", "advertiser_id")


def latest_dates(history: DataFrame, keys: Sequence[str] = ADVERTISER_KEY) -> DataFrame:
    """Return the ``latest_date`` for each key."""
    return history.groupBy(*keys).agg(F.max("date").alias("latest_date"))


def with_latest_date(
    history: DataFrame, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Add each key's ``latest_date`` to all of its rows."""
    return skew_join(history, latest_dates(history, keys), keys)


def recent_rows(
    history: DataFrame, days: int = HISTORY_DAYS, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Return the rows from the ``days`` calendar days ending on each key's latest date."""
    date_range = F.sequence(
        window_start_date(F.col("latest_date"), days), "latest_date"
    )
    return filter_by_list_keys(
        history,
        latest_dates(history, keys).select(*keys, F.explode(date_range).alias("date")),
    )


def latest_rows(history: DataFrame, keys: Sequence[str] = ADVERTISER_KEY) -> DataFrame:
    """Return the rows from each key's latest date, including duplicates."""
    return filter_by_list_keys(
        history, latest_dates(history, keys).withColumnRenamed("latest_date", "date")
    )


def filter_by_list_keys(history: DataFrame, list_keys: DataFrame) -> DataFrame:
    """Keep rows matching the keys and dates in ``list_keys``, without shuffling the rest of the history."""
    return prefiltered_join(history, list_keys, list_keys.columns, "left_semi").select(
        *history.columns
    )


def filter_to_max_date(history: DataFrame) -> DataFrame:
    """Return the ``latest_rows`` of a single-key history without a join."""
    return history.filter(F.col("date") == history.agg(F.max("date")).scalar())


def deduplicate_entries(
    history: DataFrame, score_col: str, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Deduplicate by key, product and date, keeping the highest ``score_col``."""
    return history.groupBy(*keys, "product_id", "date").agg(
        F.max(score_col).alias(score_col)
    )


def with_daily_rank(
    history: DataFrame, score_col: str, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Add each row's ``rank`` within its key and date."""
    return number_within(history, [*keys, "date"], ranking_order(score_col))


def rank_latest_rows(
    history: DataFrame, score_col: str, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Return the ``latest_rows`` with a ``rank`` column."""
    return with_daily_rank(latest_rows(history, keys), score_col, keys)


def daily_top_rows(
    history: DataFrame, score_col: str, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Return the top-ranked stored row for each key and date."""
    return first_row_per_group(history, [*keys, "date"], ranking_order(score_col))


def publication_calendar(
    history: DataFrame, keys: Sequence[str] = ADVERTISER_KEY
) -> DataFrame:
    """Return each key's publication dates, with ``issue`` (1, 2, ...), ``previous_date`` and ``latest_date``.

    The window functions process one row per date, regardless of ranking length.
    """
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("date")
    return (
        history.select(*keys, "date")
        .distinct()
        .withColumns(
            {
                "issue": F.row_number().over(ordered_window),
                "previous_date": F.lag("date").over(ordered_window),
                "latest_date": F.max("date").over(key_window),
            }
        )
    )
