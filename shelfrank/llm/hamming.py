"""Exact Hamming-distance similarity join over 64-bit fingerprints.

Fingerprints with the same popcount are packed into tiles of bounded size. The difference in
popcount is a lower bound on Hamming distance, so tile pairs whose popcounts differ by more than
the radius are pruned. The remaining pairs are compared exhaustively with XOR and popcount.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.tasks import Batches, UnionFind, map_batches
from shelfrank.operators.joins import skew_join
from shelfrank.sources.workspace import materialize

TILE_SIZE = 8192
# Comparing a fingerprint with this many others costs about as much as computing it from its text.
SECTION_SIZE = 1 << 18
# Comparisons per NumPy call, sized so that the operands fit in the CPU cache.
STRIP_CELLS = 1 << 16

POPCOUNT_KEY = ["section", "ones"]
TILE_KEY = [*POPCOUNT_KEY, "tile"]


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    section_size: int = SECTION_SIZE,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and have distinct values in ``fingerprint``.
    """
    fingerprint = F.col("fingerprint")
    masks = section_masks(fingerprints.count(), radius, section_size)
    section_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(F.lit(mask))) for mask in masks
    ]
    keyed = fingerprints.select(
        fingerprint,
        F.explode(F.array(section_keys)).alias("section"),
        F.bit_count(fingerprint).alias("ones"),
    )
    tile_counts = materialize(
        keyed.groupBy(POPCOUNT_KEY).agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        ),
        "classes",
    )
    bucketed = skew_join(keyed, tile_counts, POPCOUNT_KEY).withColumn(
        "tile", F.pmod(F.xxhash64(fingerprint), "tiles")
    )
    tiles = materialize(
        bucketed.groupBy(TILE_KEY).agg(F.collect_list(fingerprint).alias("members")),
        "tiles",
    )

    expanded = tiles.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
    expanded = skew_join(
        expanded.withColumn("ones", F.col("ones") + F.col("gap")),
        tile_counts,
        POPCOUNT_KEY,
    )
    start_tile = F.when(F.col("gap") == 0, F.col("tile")).otherwise(0)
    probe_tiles = expanded.select(
        *POPCOUNT_KEY,
        F.explode(F.sequence(start_tile, F.col("tiles") - 1)).alias("tile"),
        F.col("members").alias("guests")
    )
    tile_pairs = probe_tiles.join(tiles.hint("merge"), TILE_KEY).select(
        "guests", "members"
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(*batch.columns):
                edges = find_tile_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch(list(edges), names=["source", "target"])

    return map_batches(tile_pairs, compare_tiles, "source long, target long")


def section_masks(num_fingerprints: int, radius: int, section_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Tiles are only paired within a section, the fingerprints that are equal under one mask. This blocking
    keeps the work per fingerprint from growing linearly with the corpus and misses no matches: of
    ``radius + n`` disjoint bit bands, at least ``n`` are equal. A corpus too small to benefit is one section.
    """
    if num_fingerprints <= (radius + 1) * section_size:
        return [0]
    key_bits = math.ceil(math.log2(num_fingerprints / section_size))
    for bands_per_mask in range(1, key_bits + 1):
        num_bands, band_width = radius + bands_per_mask, math.ceil(
            key_bits / bands_per_mask
        )
        if (
            num_bands * band_width < 64
            and math.comb(num_bands, bands_per_mask) < 2**key_bits
        ):
            band_masks = [
                ((1 << band_width) - 1) << (band * band_width)
                for band in range(num_bands)
            ]
            return [sum(subset) for subset in combinations(band_masks, bands_per_mask)]
    return [0]


def find_tile_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprint pairs across two tiles and return a spanning forest of the matches."""
    values, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_indices = indices[: len(left)]
    right_indices = indices[len(left) :]
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    forest = UnionFind(len(values))
    chunk_size = max(1, STRIP_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        distances = np.bitwise_count(left[start : start + chunk_size, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            forest.connect(left_indices[start + rows], right_indices[columns])
    nodes, roots = forest.links()
    return values[nodes], values[roots]
