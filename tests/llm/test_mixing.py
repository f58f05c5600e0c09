"""Tests for source mixing against a water-filling reference computed with exact fractions."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from shelfrank.llm.mixing import (
    Mixture,
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import documents, make_edge_case_rows, split_words
from tests.support import sort_rows, collect_sorted


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: int
) -> dict:
    targets, budget = {}, Fraction(scale) * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return targets


def test_targets_and_samples_with_skewed_sources_and_edge_case_rows(spark):
    rng = random.Random(1)
    source_names = ["hot", "B", "a", "", "é", "￿", "🙂", "=", None]
    sources = rng.choices(source_names, [30, 1, 2, 9, 4, 9, 7, 3, 5], k=900)
    rows = [
        (doc_id, "w " * rng.randrange(60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (2000, None, "wordless")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = reference_targets(sizes, weights, 1.5, 2)

    docs = documents(spark, rows)
    mixture = Mixture(round_robin_weights([5, 2, 1]), scale=1.5, max_epochs=2)
    plan = plan_mix(docs, mixture).collect()
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (row[0], row[2], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows if row.size}
        assert copies <= {0, 1} or copies <= {1, 2}

    mixed = mix_documents(docs.repartition(5), mixture)
    assert mixed.columns == docs.columns
    assert collect_sorted(mixed.select("doc_id", "size")) == sort_rows(
        (row.doc_id, "extra") for row in plan for _ in range(row.copies)
    )


def test_targets_are_capped_at_max_epochs_when_budget_is_unreachable(spark):
    docs = documents(
        spark, [(1, "a b", "liked"), (2, "a b c", None), (3, "a " * 50, "unwanted")]
    )
    plan = plan_mix(docs, Mixture(weights_by_name({"liked": 3, None: 1}), max_epochs=3))
    assert collect_sorted(plan.select("doc_id", "target", "copies")) == [
        (1, 6.0, 3),
        (2, 9.0, 3),
        (3, 0.0, 0),
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="negative"):
        round_robin_weights([1, -1])
    with pytest.raises(ValueError, match="epoch"):
        Mixture(round_robin_weights([1]), max_epochs=0)
