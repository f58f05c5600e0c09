"""An exact edit-distance self-join by segment partitioning (Li, Deng, Wang and Feng, "Pass-Join", 2011).

A line is split into ``max_edits + 1`` segments, so any similar line contains one of them unchanged. For
some such segment ``i``, at most ``i`` edits precede it and ``max_edits - i`` follow it, so measuring
offsets from the nearer end of the line leaves only a few positions to probe. The index is length-aware:
lines in a narrow length band share a segment layout and are probed only from that band or just above it.
"""

from collections.abc import Iterable
from itertools import chain, groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfrank.llm.columns import WHITESPACE_CHARS, let
from shelfrank.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_utf8_texts,
    join_annotations,
)
from shelfrank.llm.edit_tiles import EditTile
from shelfrank.llm.tasks import Batches, map_batches, records
from shelfrank.operators.joins import skew_join, sieve
from shelfrank.operators.sizing import spread
from shelfrank.sources.workspace import materialize

# Approximate maximum number of lines per block of a bucket. Every CHARS_PER_LINE characters count as an extra line.
BLOCK_LINES = 30_000
CHARS_PER_LINE = 500
# Much smaller buckets are also split into a few blocks, to parallelize them across tasks.
SHARED_FROM_LINES, SHARED_BLOCKS = 150, 6
EDGES_PER_BATCH = 10_000

# Odd multipliers: the polynomial hash base, and a mixer that separates hashes by length band and segment.
HASH_BASE = 0x9E3779B97F4A7C15
INDEX_MIXER = np.uint64(0xC2B2AE3D27D4EB4F)

LINE_KEY = [*DOC_KEY, "position"]
BUCKET_ENTRY_COLUMNS = ["bucket", "indexed", "line_id"]
LINE_INDEX_SCHEMA = (
    "doc_order long, text_hash long, position int, line_id binary, buckets array<long>"
)


def index_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the ``LINE_KEY``, 128-bit ``line_id`` and probe ``buckets`` of every non-blank line.

    A line is indexed in its first ``max_edits + 1`` buckets, which correspond to its own segments.
    Lines shorter than ``min_chars`` characters have no buckets.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")

    def index_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            row_indices, positions, lines = _non_blank_lines(batch["text"])
            line_columns = {
                "position": pa.array(positions, pa.int32()),
                "line_id": pa.array(map(xxh3_128_digest, lines), pa.binary()),
                "buckets": compute_probe_buckets(lines, max_edits, min_chars),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY} | line_columns
            )

    return map_batches(
        select_utf8_texts(docs, *doc_key_columns()).drop("doc_id"),
        index_partition,
        LINE_INDEX_SCHEMA,
    )


def find_edit_distance_edges(
    docs: DataFrame,
    line_index: DataFrame,
    max_edits: int,
    lines_per_block: int = BLOCK_LINES,
) -> DataFrame:
    """Return ``line_id`` edges (``source``, ``target``) with the same connected components as the similar pairs.

    ``line_index`` is the materialized ``index_lines`` output for ``docs``. Only hashes are shuffled to find
    the few lines that share a bucket with another; the text of each is then fetched from one document.
    """
    hashed = line_index.withColumn("content", F.xxhash64("line_id"))
    entries = hashed.select("*", F.posexplode("buckets").alias("probe", "bucket"))
    entries = entries.withColumn("indexed", F.col("probe") <= max_edits)
    has_candidate_pair = (F.min("content") != F.max("content")) & F.bool_or("indexed")
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(has_candidate_pair.alias("contested"))
        .filter("contested")
        .select("bucket")
    )
    candidate_buckets = materialize(candidate_buckets, "buckets")

    prefiltered, _ = sieve(entries, candidate_buckets, ["bucket"])
    deduplicated = prefiltered.groupBy(BUCKET_ENTRY_COLUMNS).agg(
        F.min(F.struct(*LINE_KEY)).alias("place")
    )
    candidates = skew_join(
        deduplicated, candidate_buckets, ["bucket"], "left_semi"
    ).select(*BUCKET_ENTRY_COLUMNS, "place.*")
    candidate_lines = materialize(_join_line_text(candidates, docs), "candidates")

    def verify_candidates(batches: Batches) -> Batches:
        tiles = groupby(records(batches), key=itemgetter(0))
        edges = chain.from_iterable(
            _find_tile_edges(list(tile), max_edits) for _, tile in tiles
        )
        while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(ids, pa.binary()) for ids in zip(*edge_batch)],
                names=["source", "target"],
            )

    return map_batches(
        _assign_tiles(candidate_lines, lines_per_block),
        verify_candidates,
        "source binary, target binary",
    )


def compute_probe_buckets(
    lines: list[bytes], max_edits: int, min_chars: int
) -> pa.ListArray:
    """Return the hashes of each line's probe substrings, starting with its own segments."""
    texts = [line.decode(errors="replace") for line in lines]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))[:, None]
    num_segments = max_edits + 1
    band_width = 4 * (max_edits + 1)
    probe_grid = product(
        (0, 1), sorted(range(-max_edits, num_segments), key=abs), range(num_segments)
    )
    probes = [
        (bands_below, shift, i)
        for bands_below, shift, i in probe_grid
        if abs(shift) <= min(i, max_edits - i)
    ]
    bands_below, shift, segment = np.array(probes).T

    offset_in_band = (lengths - min_chars) % band_width
    band_start = lengths - offset_in_band - bands_below * band_width
    # The shortest lines of a band may match the longest of the band below, so they probe that band too.
    is_valid = (band_start >= min_chars) & (
        (bands_below == 0) | (offset_in_band < max_edits)
    )
    width = band_start // num_segments
    start = shift + np.where(
        2 * segment <= max_edits,
        segment * width,
        lengths - (num_segments - segment) * width,
    )
    start += np.cumsum(lengths, axis=0) - lengths

    hashes = _substring_hashes("".join(texts), start[is_valid], width[is_valid])
    hashes ^= (band_start * num_segments + segment)[is_valid].astype(
        np.uint64
    ) * INDEX_MIXER
    offsets = np.cumulative_sum(
        is_valid.sum(axis=1), dtype=np.int32, include_initial=True
    )
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _non_blank_lines(
    texts: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the row index, line position and stripped bytes of every non-blank line."""
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = list(map(bytes.strip, lines_by_row.values.to_numpy(zero_copy_only=False)))
    non_blank = np.flatnonzero(np.fromiter(map(bool, lines), bool, len(lines)))
    row_indices = lines_by_row.value_parent_indices().to_numpy()[non_blank]
    return (
        row_indices,
        non_blank - lines_by_row.offsets.to_numpy()[row_indices],
        list(filter(None, lines)),
    )


def _substring_hashes(text: str, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of substrings from one prefix sum. A collision only adds a pair to verify."""
    prefix_sums = np.full(len(text) + 1, HASH_BASE, np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= np.frombuffer(text.encode("utf-32-le"), "<u4")
    np.cumsum(prefix_sums, out=prefix_sums)
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * np.uint64(
        pow(HASH_BASE, -1, 2**64)
    ) ** starts.astype(np.uint64)


def _join_line_text(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each candidate's ``LINE_KEY`` with its ``line`` text."""
    candidates_by_doc = candidates.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct(*BUCKET_ENTRY_COLUMNS, "position")).alias("wanted")
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["position"]])
        )

    matched_docs = join_annotations(
        docs, materialize(candidates_by_doc, "wanted-lines"), "inner"
    )
    entries = matched_docs.select(
        F.inline(let(F.split("row.text", "\n"), attach_line_text))
    )
    return entries.select(
        *BUCKET_ENTRY_COLUMNS, F.btrim("line", F.lit(WHITESPACE_CHARS)).alias("line")
    ).distinct()


def _assign_tiles(candidate_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Partition each bucket into tiles, one per pair of its blocks. Nearly every bucket is a single block."""
    load = F.sum(1 + F.length("line") / CHARS_PER_LINE)
    num_blocks = F.greatest(
        F.ceil(load / lines_per_block),
        F.least(F.ceil(load / SHARED_FROM_LINES), F.lit(SHARED_BLOCKS)),
    )
    block_counts = candidate_lines.groupBy("bucket").agg(num_blocks.alias("blocks"))
    replicated = skew_join(candidate_lines, block_counts, ["bucket"]).select(
        "*",
        F.pmod(F.xxhash64("line"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tiles = replicated.select(
        F.concat_ws(
            ":", "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        F.signum(F.col("block") - F.col("partner")).cast("byte").alias("side"),
        "indexed",
        "line_id",
        "line",
    )
    return spread(tiles, "tile").sortWithinPartitions("tile")


def _find_tile_edges(
    rows: list[tuple], max_edits: int
) -> Iterable[tuple[bytes, bytes]]:
    """Join the indexed lines on each side of a tile with the lines on the opposite side. Side 0 is a self-join."""
    _, sides, indexed, ids, lines = zip(*rows)
    tile = EditTile(lines, max_edits)
    for side in set(sides):
        build_indices = [
            i for i, line_side in enumerate(sides) if line_side == side and indexed[i]
        ]
        # A pair of indexed lines only needs to be compared in one direction.
        probe_indices = [
            i
            for i, line_side in enumerate(sides)
            if line_side == -side and not (side < 0 and indexed[i])
        ]
        tile.join(build_indices, probe_indices)
    return ((ids[i], ids[root]) for i, root in tile.links() if ids[i] != ids[root])
