"""Row filters for pipeline runs and queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import local_timestamp_literal
from shelfrank.operators.joins import salted_semi_join
from shelfrank.schemas import require_columns


def advertisers_in(df: DataFrame) -> DataFrame:
    """Return the distinct non-null advertiser ids."""
    return (
        require_columns(df, "advertiser_id").select("advertiser_id").dropna().distinct()
    )


def filter_active_advertisers(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Keep rows whose advertiser is in ``advertisers``. Ids must match exactly, and null never matches."""
    require_columns(df, "advertiser_id")
    return salted_semi_join(
        df, require_columns(advertisers, "advertiser_id"), "advertiser_id"
    )


def filter_by_advertiser(df: DataFrame, advertiser_id: str | None) -> DataFrame:
    """Keep one advertiser's rows, or all rows if ``advertiser_id`` is None. The filter is pushed down to the scan."""
    return (
        df
        if advertiser_id is None
        else df.filter(F.col("advertiser_id") == advertiser_id)
    )


def filter_by_event_type(ads: DataFrame, *event_types: str) -> DataFrame:
    """Keep ad events whose type exactly matches one of ``event_types``."""
    return require_columns(ads, "type").filter(F.col("type").isin(*event_types))


def filter_up_to_date(df: DataFrame, run_date: date) -> DataFrame:
    """Keep rows dated on or before ``run_date``, with no lower bound. Rows with a null date are dropped."""
    return require_columns(df, "date").filter(F.col("date") <= run_date)


def filter_received_by(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep rows with a non-null ``received_at`` at or before ``cutoff``."""
    return require_columns(df, "received_at").filter(
        F.col("received_at") <= local_timestamp_literal(cutoff)
    )


def filter_log(log: DataFrame, advertisers: DataFrame, run_date: date) -> DataFrame:
    """Keep the log rows of active advertisers up to ``run_date``, leaving all columns unchanged."""
    return filter_active_advertisers(filter_up_to_date(log, run_date), advertisers)
