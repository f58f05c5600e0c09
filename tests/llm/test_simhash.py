"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfrank.llm.hamming import find_hamming_edges, section_masks
from shelfrank.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components_from_edges,
    components_by_predicate,
    documents,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def is_near(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


def test_fingerprints_match_reference():
    for text in [*EDGE_CASE_TEXTS, "a b c d e", "x " * 70_000 + random_text(1, 9)]:
        assert fingerprint((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "section_size",
    [10_000, 20, 1],
    ids=["one section", "few sections", "many sections"],
)
def test_connected_components_match_brute_force_with_small_tiles(spark, section_size):
    rng, values = random.Random(1), {0, 1, 2**64 - 1, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            values.add(value)
    values = list(map(signed, values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = collect_sorted(
        find_hamming_edges(fingerprints_df, 4, tile_size=8, section_size=section_size)
    )
    assert components_from_edges(values, edges) == components_by_predicate(
        values, is_near
    )


@pytest.mark.parametrize("count", [10**7, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_section_unchanged(count):
    masks = section_masks(count, 4, 1 << 18)
    assert 0 not in masks and len(masks) <= 35
    for bits in combinations(range(0, 64, 3), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_grouping_and_dedup_handle_near_duplicates_and_edge_cases(spark):
    base = random_text(1, 3000)
    rows = [
        (7, base),
        (3, base + " more"),
        (5, base.replace("a", "A")),
        (9, random_text(2, 300)),
        (None, base),
        *make_edge_case_rows(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = components_by_predicate(fingerprints, is_near)

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value] and row[0] is not None
        ]
        return min(ids, default=None)

    docs = documents(spark, rows)
    expected = [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]
    assert collect_sorted(near_duplicate_groups(docs)) == sort_rows(expected)
    assert {group for doc_id, _, group in expected if doc_id in (3, 5, 7)} == {3}

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.select("doc_id")) == sort_rows(
        (get_min_doc_id(min(group)),) for group in set(components.values())
    )
