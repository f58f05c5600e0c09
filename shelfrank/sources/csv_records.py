"""Parallel reader for CSV files whose quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside quotes. This module reads files line by line, in input splits, and computes
each line's ending quote state for both possible starting states. Most lines leave the state
unchanged. The remaining transitions are composed within each split, then across a file's splits
using one row per split. This identifies the lines of multiline records, and only those are shuffled
and materialized. All other lines are re-read from the source, so the files must not change until
their records have been consumed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shelfrank.functions.csv_text import ends_inside_quotes
from shelfrank.operators.joins import sieve
from shelfrank.sources.workspace import materialize, pin_scan_partitions

SPLIT_KEY = ["file", "split"]


def read_records(text_df: DataFrame, strict: bool = True) -> DataFrame:
    """Return each non-empty ``record`` with its ``file``, starting ``line`` and ``is_header`` (first in its file).

    ``text_df`` is a text file scan delimited by line feeds. An unclosed quote fails the job if
    ``strict``; otherwise each line from the start of that record onward becomes a separate record.
    """
    lines_df = _lines(text_df)
    ranges_df = materialize(_find_line_ranges(lines_df, strict), "csv-stretches")
    range_lines_df = ranges_df.select(
        "number", "is_header", F.explode(F.sequence("first", "last")).alias("line")
    )

    candidates_df, single_line_df = sieve(
        lines_df.select("file", "line", "text"), range_lines_df, ["line"]
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    joined_df = (
        candidates_df.join(range_lines_df, "line", "left")
        .groupBy("file", "number", F.when(F.col("number").isNull(), F.col("line")))
        .agg(
            F.min("line").alias("line"),
            F.array_join(sorted_lines, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    joined_df = materialize(
        joined_df.select("file", "line", "text", "is_header"), "csv-joined"
    )
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    records_df = joined_df.unionByName(single_line_df, allowMissingColumns=True).filter(
        ~_is_blank(text)
    )
    return records_df.select(
        "file", "line", record.alias("record"), "is_header"
    ).fillna({"is_header": False})


def _lines(text_df: DataFrame) -> DataFrame:
    """Return each line with its file, split, ID (consecutive within the split) and quote state transition."""
    indexed_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    text = F.col("text")
    return pin_scan_partitions(indexed_df).select(
        "*",
        ends_inside_quotes(text, False).alias("from_outside"),
        ends_inside_quotes(text, True).alias("from_inside"),
        _is_blank(text).alias("is_blank"),
    )


def _find_line_ranges(lines_df: DataFrame, strict: bool) -> DataFrame:
    """Return the line ranges (``first`` to ``last``) in each file's header or multiline record ``number``."""
    markers_df = materialize(_marks(lines_df), "csv-marks")
    quote_error = F.raise_error(
        F.concat(F.lit("A quoted field is never closed in "), F.col("file"))
    )
    state = F.when(F.col("unclosed").isNotNull() & strict, quote_error).otherwise(
        _select_by_start_state("from")
    )
    resolved_df = markers_df.join(
        _compute_split_start_states(markers_df), SPLIT_KEY
    ).withColumn("inside", state)

    line, inside = F.col("line"), F.col("inside")
    was_inside = F.coalesce(F.lag(inside).over(_split_window()), F.col("starts_inside"))
    range_start = F.coalesce(F.lag(line).over(_split_window()) + 1, F.col("first"))
    record_number = F.col("opened_before") + _select_by_start_state("opened")
    is_closed = ~record_number.eqNullSafe(F.col("unclosed"))
    ranges_df = resolved_df.select(
        "file",
        F.when((was_inside | inside) & is_closed, record_number)
        .otherwise(0)
        .alias("number"),
        (F.col("holds_header") & line.eqNullSafe(F.col("header"))).alias("is_header"),
        F.when(was_inside & is_closed, range_start).otherwise(line).alias("first"),
        line.alias("last"),
    )
    return ranges_df.filter((F.col("number") > 0) | F.col("is_header"))


def _marks(lines_df: DataFrame) -> DataFrame:
    """Return marker lines: those that affect the quote state, plus each split's first non-blank line and last line.

    For both possible starting states of its split, each marker carries the resulting quote state
    and the running count of multiline records opened.
    """
    line = F.col("line")
    identity = {"from_outside": False, "from_inside": True}
    marker = F.when(F.col("from_outside") | ~F.col("from_inside"), line).alias("mark")
    # A single scan yields one row per line that affects the quote state, plus one per split for all other lines.
    summary_df = lines_df.groupBy(*SPLIT_KEY, marker, *identity).agg(
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.min(F.when(~F.col("is_blank"), line)).alias("header"),
    )
    summary_df = materialize(summary_df, "csv-outline")
    splits_df = summary_df.groupBy(SPLIT_KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("header").alias("header"),
    )
    boundaries_df = splits_df.select(
        *SPLIT_KEY, F.explode(F.array_compact(F.array("header", "last"))).alias("line")
    )
    markers_df = (
        summary_df.filter(F.col("mark").isNotNull())
        .select(*SPLIT_KEY, F.col("mark").alias("line"), *identity)
        .unionByName(boundaries_df, allowMissingColumns=True)
        .fillna(identity)
        .groupBy(*SPLIT_KEY, "line")
        .agg(
            F.bool_or("from_outside").alias("from_outside"),
            F.bool_and("from_inside").alias("from_inside"),
        )
    )
    markers_df = _accumulate_transitions(markers_df, _split_window())
    for state, initial in identity.items():
        markers_df = markers_df.withColumn(
            "opens", F.col(state) & ~F.lag(state, default=initial).over(_split_window())
        )
        markers_df = markers_df.withColumn(
            state.replace("from", "opened"), F.count_if("opens").over(_split_window())
        )
    return markers_df.join(splits_df, SPLIT_KEY)


def _compute_split_start_states(markers_df: DataFrame) -> DataFrame:
    """Compute whether each split ``starts_inside`` quotes and how many multiline records its file ``opened_before`` it.

    ``unclosed`` is the number of the file's last multiline record, if that record is unterminated.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    opened_count = _select_by_start_state("opened")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits_df = _accumulate_transitions(
        markers_df.filter(F.col("line") == F.col("last")), file_window
    )
    return splits_df.withColumn(
        "starts_inside", F.lag("from_outside", default=False).over(file_window)
    ).select(
        *SPLIT_KEY,
        "starts_inside",
        (F.sum(opened_count).over(file_window) - opened_count).alias("opened_before"),
        (F.count("header").over(file_window) == 1).alias("holds_header"),
        F.when(
            F.last("from_outside").over(full_window),
            F.sum(opened_count).over(full_window),
        ).alias("unclosed"),
    )


def _select_by_start_state(name: str) -> Column:
    """Select the ``_inside`` or ``_outside`` variant of column ``name`` based on the split's starting quote state."""
    return F.when(F.col("starts_inside"), F.col(f"{name}_inside")).otherwise(
        F.col(f"{name}_outside")
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(SPLIT_KEY).orderBy("line")


def _accumulate_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each quote state transition with the composition of all transitions up to and including it.

    A transition preserves, toggles or resets the state. The result is the most recent reset value,
    or the initial state if there is none, inverted once for each subsequent toggle.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    df = df.withColumn("flipped", F.count_if(outside & ~inside).over(window) % 2 == 1)
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    initial = {"from_outside": False, "from_inside": True}
    return df.withColumns(
        {
            name: F.coalesce(last_reset, F.lit(state)) != flipped
            for name, state in initial.items()
        }
    )


def _is_blank(text: Column) -> Column:
    return text.isin("", "\r")
