"""Test the similarity join and connected components on inputs that break naive implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.components import connected_components
from shelfrank.operators.similarity import (
    candidate_pairs,
    shared_items,
    find_similar_sets,
)
from tests.support import assert_same_rows, collect_sorted, session_with


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 10), Fraction(3, 10), Fraction(2, 3), Fraction(1)],
    ids=str,
)
def test_similarity_join_matches_brute_force(spark, run_case, threshold):
    rng = random.Random(3)
    item_sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.choice([1, 2, 4, 13, 40]))}
        for _ in range(150)
    ]

    def check(threshold: Fraction) -> None:
        members = spark.createDataFrame(
            [(owner, item) for owner, items in enumerate(item_sets) for item in items],
            "a long, b long",
        )
        expected = [
            (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
            for (owner_a, a), (owner_b, b) in combinations(enumerate(item_sets), 2)
            if Fraction(len(a & b), len(a | b)) >= threshold
        ]
        assert_same_rows(
            collect_sorted(find_similar_sets(members, "a", "b", threshold)), expected
        )

    run_case(check)


def test_item_shared_by_all_sets_does_not_inflate_candidate_pairs(spark):
    owner = F.col("id")
    items = F.array(
        F.lit("common"),
        F.format_string("twin%d", F.floor(owner / 2)),
        F.format_string("own%d", owner),
    )
    members = spark.range(4000).select(
        owner.alias("owner"), F.explode(items).alias("item")
    )
    assert candidate_pairs(shared_items(members), Fraction(3, 10)).count() == 2000


def test_singleton_set_of_common_item_matches_across_all_blocks(spark):
    items = F.when(F.col("id") == 0, F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), "id", -F.col("id"))
    )
    members = spark.range(2500).select("id", F.explode(items).alias("item"))
    assert_same_rows(
        collect_sorted(find_similar_sets(members, "id", "item", Fraction(3, 10))),
        [(0, other_id, 1, 1 / 3) for other_id in range(1, 2500)],
    )


def test_similarity_join_returns_all_pairs_for_many_duplicate_sets(spark):
    num_duplicates, set_size = 1500, 400
    items = F.sequence(
        F.lit(1),
        F.when(F.col("id") < num_duplicates, set_size).otherwise(set_size // 2),
    )
    members = spark.range(num_duplicates + 1).select(
        "id", F.explode(items).alias("item")
    )
    pairs = find_similar_sets(members, "id", "item", Fraction(3, 10)).filter(
        "owner_a < owner_b"
    )
    counts = pairs.groupBy("shared", "jaccard").agg(
        F.count("*"), F.count_distinct("owner_a", "owner_b")
    )
    num_duplicate_pairs = num_duplicates * (num_duplicates - 1) // 2
    assert collect_sorted(counts) == [
        (set_size // 2, 0.5, num_duplicates, num_duplicates),
        (set_size, 1.0, num_duplicate_pairs, num_duplicate_pairs),
    ]


def test_connected_components_merges_long_chains_across_small_batches(spark):
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    )
    chain_edges = [(node, node + 1) for node in range(2999) if node % 1000 != 999]
    star_edges = [(3000, node) for node in range(3001, 4000)]
    edges = session.createDataFrame(
        [*chain_edges, *star_edges, (4000, 4000)], "source long, target long"
    )
    components = connected_components(edges, batches_at_a_time=1).groupBy("component")
    component_stats = components.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert collect_sorted(component_stats) == [
        (start, start + 999, 1000) for start in range(0, 4000, 1000)
    ] + [(4000, 4000, 1)]
