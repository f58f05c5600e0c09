"""Tests for the block matrix nearest-neighbour join against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.neighbours import Quantised, nearest_neighbours
from tests.support import assert_same_rows, collect_sorted


def embeddings(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "dimensions"], F.lit("extra"))
    )


def reference_search(rows: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in rows if vec_id % 100 == 0
    }:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return result


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_bounds_contain_exact_distances_at_any_scale(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.standard_cauchy((60, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (60, 1)
    )
    lower, upper = Quantised.of(vectors).distance_bounds(Quantised.of(vectors))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()


@pytest.mark.parametrize("block_values", [100, 10**6])
def test_full_recall_with_heavily_duplicated_vector_and_near_ties(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + 1e-6 * rng.normal(size=vectors[1::7].shape)
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    neighbours = nearest_neighbours(
        df.filter("vec_id % 100 = 0"), df, block_values=block_values
    )
    assert_same_rows(collect_sorted(neighbours), reference_search(rows, 10))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [0.0, -1.0]),
        (3, [4.0, 4.0]),
        (3, [4.0, 4.0]),
    ]
    valid_rows += [(100, [1.0]), (-100, [2.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    invalid_rows = [
        (200 + 100 * i + offset, vector)
        for i, vector in enumerate(invalid_vectors)
        for offset in (0, 1)
    ]
    df = embeddings(spark, [*valid_rows, *invalid_rows, (None, [1.0, 0.0])])
    assert_same_rows(
        collect_sorted(nearest_neighbours(df.filter("vec_id % 100 = 0"), df)),
        reference_search(valid_rows, 10),
    )
