"""Table differences: by key for incremental loads, and by whole row for archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.numbering import replicate_rows, first_row_per_group


def find_new_rows(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of ``df`` for each ``key`` that is not in ``existing``.

    Duplicate keys resolve to the row with the highest values in column order, so a retried
    load always picks the same row.
    """
    tiebreakers = [F.desc(name) for name in df.columns if name not in key]
    deduplicated = (
        first_row_per_group(df, key, tiebreakers) if tiebreakers else df.distinct()
    )
    return deduplicated.join(
        existing.select(*key).distinct(), list(key), "left_anti"
    ).select(*df.columns)


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(other)``, generating the copies of heavily duplicated rows across many tasks."""
    columns = df.columns
    signed = df.withColumn("_copies", F.lit(1)).unionByName(
        other.select(*columns, F.lit(-1).alias("_copies"))
    )
    net_counts = signed.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return replicate_rows(net_counts, F.col("_copies"), "_copy").select(*columns)
