"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each pair of a query block and a vector block forms one cell. Within a cell, int8 dot products give
approximate distances whose error is bounded by the sum of the two vectors' quantisation errors. Only
pairs that could still be in a query's top k are rescored from the original values, so recall is 1.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.tasks import Batches, map_batches, records
from shelfrank.schemas import require_columns

# Vector components per block, and query and vector rows per matrix multiplication tile.
BLOCK_VALUES = 1 << 21
TILE_QUERIES, TILE_VECTORS = 256, 2048
RESULTS_PER_BATCH = 1000

MAX_QUANTISED_VALUE = 127
# Up to this many dimensions, dot products of codes are integers that float32 represents exactly.
MAX_EXACT_FLOAT32_DIMS = 2**24 // MAX_QUANTISED_VALUE**2
# Fraction of the vector's norm added to each error bound to cover floating-point rounding.
ROUNDING_MARGIN = 1e-6

NeighbourList = list[tuple[float, int]]
CELL_KEY = ["dimensions", "query_block", "vector_block"]
NEIGHBOUR_LIST_SCHEMA = (
    "query_id long, query_hash long, scores array<double>, vec_ids array<long>"
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest ``vectors`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance in double
    precision, with ties broken by ascending ``vec_id``. If ``skip_own_id`` is set, candidates with the
    same id as the query are excluded. A query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Queries are deduplicated, but
    a duplicate candidate can appear once per input row. Other columns are ignored, and empty input
    produces empty output.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}")
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_hash", F.xxhash64("embedding"))
    )
    vectors = _filter_valid_vectors(vectors)
    num_query_blocks = _count_blocks(queries, block_values)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_vector_blocks = max(
        _count_blocks(vectors, block_values), math.ceil(parallelism / num_query_blocks)
    )

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        neighbours = (
            _search_cell(query_block, vector_block, k, skip_own_id)
            if len(query_block) and len(vector_block)
            else []
        )
        keys = zip(
            query_block["vec_id"].to_pylist(), query_block["query_hash"].to_pylist()
        )
        return pa.Table.from_batches([_to_record_batch(list(zip(keys, neighbours)))])

    def merge(batches: Batches) -> Batches:
        per_query = groupby(records(batches), key=itemgetter(0, 1))
        merged = (
            (key, _merge_top_k((zip(*row[2:]) for row in rows), k))
            for key, rows in per_query
        )
        while chunk := list(islice(merged, RESULTS_PER_BATCH)):
            yield _to_record_batch(chunk)

    query_cells = _replicate_to_cells(
        queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
    )
    vector_cells = _replicate_to_cells(
        vectors, "vector_block", num_vector_blocks, "query_block", num_query_blocks
    )
    cell_top_k = (
        query_cells.groupBy(CELL_KEY)
        .cogroup(vector_cells.groupBy(CELL_KEY))
        .applyInArrow(search, NEIGHBOUR_LIST_SCHEMA)
    )
    top_k = map_batches(
        cell_top_k.repartition("query_id").sortWithinPartitions(
            "query_id", "query_hash"
        ),
        merge,
        NEIGHBOUR_LIST_SCHEMA,
    )
    exploded = top_k.select(
        "query_id", "scores", F.posexplode("vec_ids").alias("place", "vec_id")
    )
    position = F.col("place")
    return exploded.select(
        "query_id",
        (position + 1).alias("rank"),
        "vec_id",
        F.col("scores")[position].alias("score"),
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors and their int8 ``codes``. ``errors`` bounds the L2 error of reconstructing each as code times scale."""

    values: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Quantised":
        """Quantise each row with its own scale."""
        scales = np.maximum(
            np.abs(values).max(axis=1) / MAX_QUANTISED_VALUE, np.finfo(np.float64).tiny
        )
        codes = np.rint(values / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        errors = np.linalg.norm(
            values - dequantised, axis=1
        ) + ROUNDING_MARGIN * np.linalg.norm(values, axis=1)
        return cls(values, codes, scales, (dequantised**2).sum(axis=1), errors)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise distance, using the triangle inequality."""
        # NumPy matmul is only fast for floats, so cast the codes to a float type that keeps their dot products exact.
        dtype = (
            np.float32 if self.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        dot_products = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * np.outer(self.scales, other.scales)
        distances = np.sqrt(
            np.maximum(
                self.squared_lengths[:, None]
                + other.squared_lengths
                - 2 * dot_products,
                0,
            )
        )
        max_error = self.errors[:, None] + other.errors
        return distances - max_error, distances + max_error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = require_columns(vectors, "vec_id", "embedding").select(
        F.col("vec_id").cast("long"), "embedding"
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


def _replicate_to_cells(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to one block on its own side of the join, and replicate it for every block on the other side.

    The block depends only on the row's contents, so assignment is deterministic across task retries.
    """
    return df.select(
        *[F.col(name).alias(name) for name in df.columns],
        F.size("embedding").alias("dimensions"),
        F.pmod(F.hash("vec_id", "embedding"), F.lit(num_blocks)).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
    )


def _iter_quantised_tiles(
    block: pa.Table, tile_size: int
) -> Iterator[tuple[np.ndarray, Quantised]]:
    for start in range(0, len(block), tile_size):
        tile = block.slice(start, tile_size)
        values = (
            tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        yield tile["vec_id"].to_numpy(), Quantised.of(values.reshape(len(tile), -1))


def _search_cell(
    query_block: pa.Table, vector_block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[NeighbourList]:
    """Yield the ``k`` nearest neighbours in ``vector_block`` for each query in ``query_block``, in order."""
    vector_tiles = list(_iter_quantised_tiles(vector_block, TILE_VECTORS))
    for query_ids, queries in _iter_quantised_tiles(query_block, TILE_QUERIES):
        top_k: list[NeighbourList] = [[] for _ in query_ids]
        thresholds = np.full(len(query_ids), np.inf)
        for ids, vectors in vector_tiles:
            lower_bounds, upper_bounds = queries.distance_bounds(vectors)
            is_excluded = (query_ids[:, None] == ids) & skip_own_id
            if len(ids) >= k:
                thresholds = np.fmin(
                    thresholds,
                    np.partition(np.where(is_excluded, np.inf, upper_bounds), k - 1)[
                        :, k - 1
                    ],
                )
            is_candidate = ~(lower_bounds > thresholds[:, None]) & ~is_excluded
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                mask = is_candidate[row]
                scores = np.sqrt(
                    ((vectors.values[mask] - queries.values[row]) ** 2).sum(axis=1)
                )
                top_indices = np.lexsort((ids[mask], scores))[:k]
                top_k[row] = _merge_top_k(
                    [
                        top_k[row],
                        zip(
                            scores[top_indices].tolist(),
                            ids[mask][top_indices].tolist(),
                        ),
                    ],
                    k,
                )
                if len(top_k[row]) == k:
                    thresholds[row] = top_k[row][-1][0]
        yield from top_k


def _merge_top_k(sorted_lists: Iterator[NeighbourList], k: int) -> NeighbourList:
    """Merge sorted lists and return the ``k`` smallest entries, holding only two lists at a time."""
    top_k: NeighbourList = []
    for entries in sorted_lists:
        top_k = list(islice(heapq.merge(top_k, entries), k))
    return top_k


def _to_record_batch(
    results: list[tuple[tuple[int, int], NeighbourList]],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "query_id": pa.array([key[0] for key, _ in results], pa.int64()),
            "query_hash": pa.array([key[1] for key, _ in results], pa.int64()),
            "scores": pa.array(
                [[score for score, _ in neighbours] for _, neighbours in results],
                pa.list_(pa.float64()),
            ),
            "vec_ids": pa.array(
                [[vec_id for _, vec_id in neighbours] for _, neighbours in results],
                pa.list_(pa.int64()),
            ),
        }
    )
