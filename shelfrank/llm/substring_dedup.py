"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

The first pass counts every window in a sketch, and the second does an exact grouping of the candidate
duplicates. A window's sketch key is its anchor (minimizer): the smallest hash among its half-length
n-grams. Identical windows have the same anchor, so counts are never underestimated. Adjacent
windows usually share an anchor too, so a run of them costs one update and one lookup.
"""

import re
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_utf8_texts,
    join_annotations,
)
from shelfrank.llm.count_min import KEYS_PER_BLOCK, build_repeat_sketch
from shelfrank.llm.tasks import Batches, hash_words, map_batches, map_texts, records
from shelfrank.operators.joins import sieve
from shelfrank.sources.workspace import materialize

WINDOW_WORDS = 50
# Each task caches this many windows, so the digests of a very common passage are shuffled only once per task.
WINDOW_CACHE_SIZE = 400_000
# Windows are partitioned by anchor to keep runs together. Those with a hot anchor use their digest to avoid skew.
HOT_ANCHOR_RUNS = 100
NO_ANCHOR = 0

WORD_AND_GAP = re.compile(rb"\S+\s*")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def dedup_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    keys_per_block: float = KEYS_PER_BLOCK,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller ``doc_id``.

    For each row of ``docs``, return its ``doc_id``, the remaining ``text`` with whitespace preserved,
    and the ``removed`` spans (``start``, ``end``) as zero-based, end-exclusive word positions.
    Windows are taken from the original text and compared by 128-bit digest. ``keys_per_block`` trades
    sketch size against the cost of the second pass, and never changes the result.

    Null text is treated as empty, and texts are never truncated. Rows with the same id, identical
    or not, are not deduplicated against each other. Null ids sort last. Other columns
    are ignored, and empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    candidates = materialize(
        _find_candidate_runs(docs, window_words, keys_per_block), "suspect-runs"
    )
    duplicates = materialize(
        _find_duplicate_windows(
            join_annotations(docs, candidates, "inner"), window_words
        ),
        "repeated-windows",
    )

    def remove_duplicates(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            texts, spans = zip(
                *(
                    _remove_windows(text, starts, window_words)
                    for _, starts, text in records([batch])
                )
            )
            columns = [
                batch["doc_id"],
                pa.array(texts, pa.binary()),
                pa.array(spans, SPANS),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "removed"])

    annotated = select_utf8_texts(
        join_annotations(docs, duplicates).select("row.doc_id", "row.text", "starts"),
        "starts",
    )
    result = map_batches(
        annotated,
        remove_duplicates,
        "doc_id long, text binary, removed array<struct<start: int, end: int>>",
    )
    return result.withColumn("text", F.col("text").cast("string"))


def anchor_runs(text: bytes, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows with the same anchor into runs, and return the anchors and run boundaries."""
    words = text.split()
    if len(words) < window_words:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    ngram_size = (window_words + 1) // 2
    prefix_sums = np.cumulative_sum(hash_words(words), include_initial=True)
    anchors = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]).view(np.int64)
    ngrams_covered = 1
    ngrams_per_window = window_words - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        anchors = np.minimum(anchors[step:], anchors[:-step])
        ngrams_covered += step
    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    ).astype(np.int32)
    return anchors[bounds[:-1]], bounds


def _find_candidate_runs(
    docs: DataFrame, window_words: int, keys_per_block: float
) -> DataFrame:
    """Return the window ``runs`` that the sketch finds in multiple documents, for each document that has any."""
    doc_anchors = map_texts(
        select_utf8_texts(docs, *doc_key_columns()).drop("doc_id"),
        "anchors array<long>, bounds array<int>",
        lambda: lambda text: anchor_runs(text, window_words),
    )
    doc_anchors = materialize(doc_anchors, "anchors")
    distinct_doc_anchors = doc_anchors.select(
        F.explode(F.array_distinct("anchors")).alias("anchor")
    )
    sketch = build_repeat_sketch(distinct_doc_anchors, "anchor", keys_per_block)

    runs = doc_anchors.select(
        *DOC_KEY, "bounds", F.posexplode("anchors").alias("run", "anchor")
    )
    bounds, run_index = F.col("bounds"), F.col("run")
    runs = runs.select(
        *DOC_KEY,
        "anchor",
        bounds[run_index].alias("start"),
        bounds[run_index + 1].alias("end"),
    )
    candidates = materialize(sketch.maybe_repeated(runs, "anchor"), "suspects")
    hot_anchors = (
        candidates.groupBy("anchor").count().filter(F.col("count") > HOT_ANCHOR_RUNS)
    )
    hot_runs, cold_runs = sieve(candidates, hot_anchors, ["anchor"])
    candidates = cold_runs.unionByName(hot_runs.withColumn("anchor", F.lit(NO_ANCHOR)))
    return candidates.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("anchor", "start", "end")).alias("runs")
    )


def _find_duplicate_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return each document's windows that appear in an earlier one as ``starts``, a bitmap in 64-bit pages."""

    def hash_windows(batches: Batches) -> Batches:
        first_seen: dict[bytes, int] = {}
        for _, doc_rows in groupby(records(batches), key=itemgetter(0, 1)):
            if len(first_seen) > WINDOW_CACHE_SIZE:
                first_seen.clear()
            yield _window_rows(*next(doc_rows), window_words, first_seen)

    text = F.col("row.text").cast("binary").alias("text")
    sorted_docs = candidates.select(
        *DOC_KEY, "runs.anchor", "runs.start", "runs.end", text
    ).sortWithinPartitions(DOC_KEY)
    schema = "route long, high long, low long, doc_order long, text_hash long, page long, bits long, settled boolean"
    windows = map_batches(sorted_docs, hash_windows, schema).repartition("route")

    min_doc_order = F.min("doc_order").over(Window.partitionBy("route", "high", "low"))
    duplicates = windows.withColumn("first", min_doc_order).filter(
        F.col("settled") | (F.col("first") < F.col("doc_order"))
    )
    pages = duplicates.groupBy(*DOC_KEY, "page").agg(F.bit_or("bits").alias("bits"))
    return pages.groupBy(DOC_KEY).agg(
        F.collect_list(F.array("page", "bits")).alias("starts")
    )


def _window_rows(
    doc_order: int,
    text_hash: int,
    anchors: list[int],
    run_starts: list[int],
    run_ends: list[int],
    text: bytes,
    window_words: int,
    first_seen: dict[bytes, int],
) -> pa.RecordBatch:
    """Build one row per candidate window and bitmap page of a document. Equal windows share the shuffle key ``route``.

    A window this task has already seen in an earlier document is a known duplicate (``settled``). It needs
    no digest, and is partitioned by document to avoid skew from common passages.
    """
    words = text.split()
    normalized = b" ".join(words)
    offsets = np.cumulative_sum(
        np.fromiter(map(len, words), np.int64, len(words)) + 1, include_initial=True
    )
    run_lengths = np.subtract(run_ends, run_starts)
    starts = np.arange(run_lengths.sum()) + np.repeat(
        run_ends - np.cumsum(run_lengths), run_lengths
    )
    window_slices = map(
        slice, offsets[starts].tolist(), (offsets[starts + window_words] - 1).tolist()
    )
    digests = list(
        map(xxhash.xxh3_128_digest, map(normalized.__getitem__, window_slices))
    )

    already_seen = (
        np.fromiter(map(first_seen.setdefault, digests, repeat(doc_order)), np.int64)
        < doc_order
    )
    high, low = np.where(
        already_seen, 0, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    )
    window_anchors = np.repeat(anchors, run_lengths)
    shuffle_keys = np.select(
        [already_seen, window_anchors == NO_ANCHOR],
        [doc_order ^ text_hash, high],
        window_anchors,
    )

    group_keys = np.stack([high, low, starts // 64])
    sort_order = np.lexsort(group_keys)
    group_starts = np.flatnonzero(
        np.append(True, np.diff(group_keys[:, sort_order]).any(axis=0))
    )
    first_indices = sort_order[group_starts]
    return pa.record_batch(
        {
            "route": shuffle_keys[first_indices],
            "high": high[first_indices],
            "low": low[first_indices],
            "doc_order": np.full(len(group_starts), doc_order),
            "text_hash": np.full(len(group_starts), text_hash),
            "page": starts[first_indices] // 64,
            "bits": np.bitwise_or.reduceat(1 << starts[sort_order] % 64, group_starts),
            "settled": already_seen[first_indices],
        }
    )


def _remove_windows(
    text: bytes, pages: list[list[int]] | None, window_words: int
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the windows whose start positions are set in the bitmap. Return the remaining text and removed spans."""
    if not pages:
        return text, []
    page_numbers, bits = np.array(sorted(pages), "<i8").T.copy()
    page_indices, bit_offsets = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    starts = page_numbers[page_indices] * 64 + bit_offsets
    gaps = np.flatnonzero(np.diff(starts) > window_words)
    span_starts = starts[np.append(0, gaps + 1)].tolist()
    span_ends = (starts[np.append(gaps, -1)] + window_words).tolist()

    words = WORD_AND_GAP.findall(text)
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    remaining_segments = (
        b"".join(words[start:end])
        for start, end in zip([0, *span_ends], [*span_starts, len(words)])
    )
    return leading_whitespace + b"".join(remaining_segments), list(
        zip(span_starts, span_ends)
    )
