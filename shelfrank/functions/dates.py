"""Date and timestamp expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.settings import HISTORY_DAYS, RUN_DELAY_HOURS

# yyyy-MM-dd, optionally followed by HH:mm:ss. Year 0000 is rejected.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def try_parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, discarding any time part. Return null for malformed or nonexistent dates."""
    return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse like ``try_parse_date``, but fail the job on malformed input. Null or empty input returns null."""
    parse_error = F.raise_error(F.concat(F.lit("Malformed date: "), text))
    return F.when(text != "", F.coalesce(try_parse_date(text), parse_error))


def iso_day(date_col: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return date_col.cast("date").cast("string")


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def window_start_date(end_date: Column, days: int = HISTORY_DAYS) -> Column:
    """Return the start of the window of ``days`` calendar days ending on ``end_date``, inclusive."""
    return F.date_sub(end_date, days - 1)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def age_in_weeks(run_date: date, date_col: Column) -> Column:
    """Return the age in whole weeks: 0 for the seven days ending on ``run_date``, -1 for the next seven."""
    return F.floor(F.datediff(F.lit(run_date), date_col) / 7)


def run_start(run_date: Column) -> Column:
    """Return the start time of the run for ``run_date``, which is also when its ranking becomes available."""
    return run_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(RUN_DELAY_HOURS)
    )


def last_run_date_at(timestamp: Column) -> Column:
    """Return the latest date whose run has started as of ``timestamp``; the inverse of ``run_start``."""
    return (timestamp - F.make_dt_interval(hours=F.lit(RUN_DELAY_HOURS))).cast("date")
