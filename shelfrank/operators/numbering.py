"""Assign ordered row numbers without sending a large group through a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.search import number_at
from shelfrank.operators.sizing import fits_broadcast, spread
from shelfrank.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 200_000

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
ROW_BITS = 33


def ranking_order(score_col: str) -> SortOrder:
    """Return the sort order used by all rankings: score descending, then product id ascending."""
    return [F.desc(score_col), "product_id"]


def top_k(
    rows: DataFrame, group: Sequence[str], order: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. Ties never extend the limit.

    Spark applies the limit in each task before the shuffle, so a group of any size sends at
    most ``k`` rows per task. This only applies up to a configured threshold for ``k``; beyond
    that, large groups are split by ``number_within``.
    """
    if k < 1:
        raise ValueError(f"A list needs a length of at least 1, not {k}")
    has_limit_pushdown = k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    add_row_number = _with_group_row_number if has_limit_pushdown else number_within
    return add_row_number(rows, group, order, name).filter(F.col(name) <= k)


def first_row_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k(rows, group, order, 1, "_place").drop("_place")


def number_within(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    name: str = "rank",
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Number all rows of each group from 1, without gaps, ties or a limit.

    Uses a window function if the table is small or a count shows that every group fits in one
    task. Otherwise the table is sorted globally, which spreads a large group across many
    tasks, and each row is numbered by its offset from its group's first global row number. That
    start is joined back per block, so the join key is not skewed either.
    """
    if (
        fits_broadcast(rows)
        or rows.groupBy(*group).count().filter(F.col("count") > task_rows).isEmpty()
    ):
        return _with_group_row_number(rows, group, order, name)
    numbered = with_global_row_number(rows, [*group, *order], "_line")
    numbered = numbered.withColumns(
        {"_group": F.struct(*group), "_block": F.floor(F.col("_line") / task_rows)}
    )
    block_starts = numbered.groupBy("_group", "_block").agg(
        F.min("_line").alias("_start")
    )
    group_starts = block_starts.withColumn(
        "_start", F.min("_start").over(Window.partitionBy("_group"))
    )
    row_number = (F.col("_line") - F.col("_start") + 1).cast("int")
    return numbered.join(group_starts, ["_group", "_block"]).select(
        *rows.columns, row_number.alias(name)
    )


def with_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Sort the table and number its rows from 1. The result keeps that order when it is written.

    The sort picks its partition bounds by sampling, so it is checkpointed to stop executor loss
    from moving rows between partitions. Only one count per partition is collected.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_id", ROW_BITS))
    partition_sizes = sorted(sorted_df.groupBy("_part").count().collect())
    partition_starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = {
        part: start + 1 - (part << ROW_BITS)
        for (part, _), start in zip(partition_sizes, partition_starts)
    }
    offset = number_at(
        F.col("_part"),
        [offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)],
    )
    return sorted_df.select(*rows.columns, (F.col("_id") + offset).alias(name))


def replicate_rows(
    rows: DataFrame, count: Column, name: str, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Replicate each row ``count`` times, numbered from 1. Large counts are generated in chunks across many tasks."""
    with_counts = rows.withColumn("_count", count).filter(F.col("_count") > 0)
    chunks = with_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_count", F.lit(task_rows)))
    )
    copy_numbers = F.sequence(
        "_first", F.least("_count", F.col("_first") + (task_rows - 1))
    )
    return spread(chunks, *rows.columns, "_first").select(
        *rows.columns, F.explode(copy_numbers).alias(name)
    )


def _with_group_row_number(
    rows: DataFrame, group: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    return rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
