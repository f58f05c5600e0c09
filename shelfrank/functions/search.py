"""Lookup expressions over small lists known at planning time, which avoid joining the lists to every row."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.settings import run_dates


def number_at(index: Column, numbers: Iterable[int]) -> Column:
    """Return the element of ``numbers`` at a zero-based ``index``, or null if it is out of bounds."""
    # Build the array as a SQL string so that even a very long list takes a single JVM call.
    return F.get(
        F.expr(f"array({', '.join(f'{number:d}' for number in numbers)})"),
        index.cast("int"),
    )


def date_at(index: Column, dates: Sequence[date]) -> Column:
    """Return the element of ``dates`` at a zero-based ``index``."""
    return F.date_add(
        F.lit(dates[0]), number_at(index, [(day - dates[0]).days for day in dates])
    )


def date_lower_bound_index(date_col: Column, dates: Sequence[date]) -> Column:
    """Compute ``lower_bound_index`` for non-null dates using a lookup table with one entry per calendar day."""
    index_lookup = [bisect_left(dates, day) for day in run_dates(dates[0], dates[-1])]
    day_offset = F.greatest(F.datediff(date_col, F.lit(dates[0])), F.lit(0))
    return F.coalesce(number_at(day_offset, index_lookup), F.lit(len(dates)))


def lower_bound_index(value: Column, bounds: Sequence[Column]) -> Column:
    """Return the index of the first bound that is at least ``value``. ``bounds`` must be sorted ascending.

    Return ``len(bounds)`` if there is no such bound or the value is null. The expression is a
    binary search, so 500 bounds take nine comparisons per row.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(value <= bounds[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return binary_search(0, len(bounds))
