"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import let
from shelfrank.llm.corpus import DOC_KEY, join_annotations
from shelfrank.llm.edit_join import LINE_KEY, find_edit_distance_edges, index_lines
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_join, sieve
from shelfrank.sources.workspace import materialize

MAX_EDITS = 2
# At this length, edits affect at most 10% of a line. In shorter lines they tend to change the meaning.
MIN_CHARS = 20


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record their zero-based positions in ``removed_lines``.

    Text is split on line feeds, and lines are compared with surrounding whitespace trimmed. Two lines
    match if they are equal, or if both have at least ``min_chars`` characters and are within ``max_edits``
    edits. Only the first occurrence in each connected component of matches is kept, ordered by
    ``doc_id`` (nulls last, ties broken by a hash of the text) and then by position.

    Blank lines are always kept, null text stays null, and a document that loses every line is kept
    with empty text. Lines are never truncated for comparison. Duplicate rows count as one document and
    get the same result. Other columns pass through, but an existing ``removed_lines`` is overwritten.
    Empty input produces empty output.
    """
    annotated = join_annotations(
        docs,
        materialize(
            _find_duplicate_lines(docs, max_edits, min_chars), "repeated-lines"
        ),
    )
    text = F.col("row.text")
    removed = F.col("removed")
    deduped_text = F.when(removed.isNull(), text).otherwise(
        _remove_lines(text, removed)
    )
    deduped_row = (
        F.col("row")
        .withField("text", deduped_text)
        .withField("removed_lines", F.coalesce(removed, F.array()))
    )
    return annotated.select(deduped_row.alias("row")).select("row.*")


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the sorted positions of duplicate lines as ``removed``, for each document that has any."""
    line_index = materialize(index_lines(docs, max_edits, min_chars), "line-index")
    components = connected_components(
        find_edit_distance_edges(docs, line_index, max_edits)
    ).withColumnRenamed("node", "line_id")
    line_counts = (
        line_index.groupBy("line_id").count().join(components, "line_id", "left")
    )
    duplicates = line_counts.filter(
        (F.col("count") > 1) | F.col("component").isNotNull()
    )
    duplicates = materialize(
        duplicates.select("line_id", F.coalesce("component", "line_id").alias("class")),
        "classes",
    )

    candidates, _ = sieve(line_index, duplicates, ["line_id"])
    occurrences = skew_join(candidates, duplicates, ["line_id"]).select(
        "class", F.struct(*LINE_KEY).alias("place")
    )
    occurrences = materialize(occurrences, "occurrences")
    first_occurrences = occurrences.groupBy("class").agg(F.min("place").alias("first"))
    to_remove = skew_join(occurrences, first_occurrences, ["class"]).filter(
        F.col("place") != F.col("first")
    )
    return (
        to_remove.select("place.*")
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set("position")).alias("removed"))
    )


def _remove_lines(text: Column, removed_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
