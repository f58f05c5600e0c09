"""Business rules and schedule settings shared by all jobs."""

from datetime import date, timedelta

# Maximum number of products per advertiser ranking, and length of the served history window in days.
LIST_LENGTH = 20
HISTORY_DAYS = 7

# The two recognized ad event types. Values that do not match exactly are ignored.
CLICK = "click"
IMPRESSION = "impression"

# The run for a given date starts at 23:00 the following day.
RUN_DELAY_HOURS = 47

# The schedule's start date, and the default run date for queries.
FIRST_RUN_DATE = date(2024, 11, 29)
DEFAULT_RUN_DATE = date(2024, 12, 20)


def run_dates(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last run date {end_date} lies before the first, {start_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
