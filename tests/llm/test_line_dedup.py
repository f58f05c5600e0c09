"""Tests for line deduplication and its edit-distance join against an all-pairs dynamic programming reference."""

import random
from itertools import product

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import edit_tiles
from shelfrank.llm.edit_distance import within_edits
from shelfrank.llm.edit_join import (
    find_edit_distance_edges,
    index_lines,
    compute_probe_buckets,
)
from shelfrank.llm.edit_tiles import EditTile, segment_buckets
from shelfrank.llm.line_dedup import dedup_lines
from tests.llm.support import (
    components_from_edges,
    components_by_predicate,
    documents,
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)
from tests.support import sort_rows, collect_sorted


@settings(max_examples=1500, deadline=None)
@given(st.text("ab🙂", max_size=10), st.text("ab🙂", max_size=10), st.integers(0, 5))
def test_banded_check_matches_full_edit_distance(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_banded_check_handles_lines_longer_than_a_machine_word():
    rng = random.Random(1)
    for _ in range(150):
        line = "".join(rng.choices("ab", k=90))
        edited = apply_random_edits(line, rng.randint(0, 6), rng, "ab")
        distance = edit_distance(line, edited)
        assert [within_edits(line, edited, limit) for limit in range(6)] == [
            distance <= limit for limit in range(6)
        ]


@pytest.mark.parametrize(("max_edits", "block_lines"), [(1, 1000), (2, 7), (3, 1000)])
def test_edit_join_components_match_brute_force(spark, max_edits, block_lines):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcdef", k=size))
        for size in range(9, 40)
        for _ in range(2)
    ]
    variants = [
        apply_random_edits(line, rng.randint(1, max_edits + 1), rng)
        for line in originals
        for _ in range(3)
    ]
    templated_lines = [
        f"posted by user number {rng.randrange(10**4)}" for _ in range(60)
    ]
    lines = [*originals, *variants, *templated_lines, *originals]

    def is_similar(left: str, right: str) -> bool:
        passes_length_filter = (
            min(len(left), len(right)) >= 10
            and abs(len(left) - len(right)) <= max_edits
        )
        return passes_length_filter and edit_distance(left, right) <= max_edits

    lines_by_hash = {xxhash.xxh3_128_digest(line.encode()): line for line in lines}
    docs = documents(
        spark, [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    )
    hash_edges = collect_sorted(
        find_edit_distance_edges(
            docs, index_lines(docs, max_edits, 10), max_edits, block_lines
        )
    )
    edges = [(lines_by_hash[left], lines_by_hash[right]) for left, right in hash_edges]
    assert components_from_edges(lines, edges) == components_by_predicate(
        lines, is_similar
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
def test_probe_buckets_cover_similar_lines_of_equal_or_shorter_length(max_edits):
    rng = random.Random(max_edits)
    min_chars = max_edits + 1
    originals = [
        "".join(rng.choices("abcdé漢🙂", k=rng.randint(min_chars + max_edits, 90)))
        for _ in range(3000)
    ]
    pairs = [
        sorted([line, apply_random_edits(line, max_edits, rng)], key=len)
        for line in originals
    ]
    buckets_by_side = (
        compute_probe_buckets([line.encode() for line in side], max_edits, min_chars)
        for side in zip(*pairs)
    )
    for index_buckets, probe_buckets in zip(
        *(buckets.to_pylist() for buckets in buckets_by_side)
    ):
        assert set(index_buckets[: max_edits + 1]) & set(probe_buckets)


def test_dissimilar_lines_share_no_buckets_and_short_lines_have_none():
    buckets = (
        compute_probe_buckets(
            [random_text(seed, 12).encode() for seed in range(2000)], 2, 20
        )
        .flatten()
        .to_pylist()
    )
    assert len(set(buckets)) == len(buckets)
    assert compute_probe_buckets([b"short", b"\xff"], 2, 20).to_pylist() == [[], []]
    assert compute_probe_buckets([], 2, 20).to_pylist() == []


def test_blank_texts_have_no_lines_to_index(spark):
    assert index_lines(
        documents(spark, enumerate([None, "", " \n\t\n"])), 2, 20
    ).isEmpty()


def test_similar_texts_share_a_bucket_with_similar_remainders():
    rng = random.Random(1)
    for _ in range(5000):
        max_edits, text = rng.randrange(4), "".join(
            rng.choices("abc", k=rng.randrange(12))
        )
        buckets = segment_buckets(
            [(0, text), (1, "unlike")],
            [(2, apply_random_edits(text, max_edits, rng, "abc"))],
            max_edits,
        )
        pairs = (pair for bucket in buckets for pair in product(*bucket))
        assert any(
            line_id == 0 and edit_distance(left, right) <= max_edits
            for (line_id, left), (_, right) in pairs
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_recursive_tile_partitioning_preserves_components(monkeypatch, max_edits):
    monkeypatch.setattr(edit_tiles, "PARTITION_COST", 0)
    rng = random.Random(max_edits)
    for size in range(2, 16):
        fields = ["".join(rng.choices("abc", k=size)) for _ in range(20)]
        lines = [
            f"id {apply_random_edits(field, rng.randint(0, 2), rng, 'abc')}."
            for field in fields * 2
        ]
        tile = EditTile(lines, max_edits)
        tile.join(range(20), range(20, 40))
        pairs = product(range(20), range(20, 40))
        expected = [
            (left, right)
            for left, right in pairs
            if edit_distance(lines[left], lines[right]) <= max_edits
        ]
        assert components_from_edges(range(40), tile.links()) == components_from_edges(
            range(40), expected
        )


def test_templated_lines_avoid_all_pairs_verification(monkeypatch):
    rng, verified_pairs = random.Random(1), []
    monkeypatch.setattr(
        edit_tiles,
        "within_edits",
        lambda *args: verified_pairs.append(args) or within_edits(*args),
    )
    lines = [
        f"Posted by user {rng.randrange(10**8)} on the made-up forum"
        for _ in range(5000)
    ]
    EditTile(lines, 2).join(range(len(lines)), range(len(lines)))
    assert len(verified_pairs) < 40 * len(lines)


def test_dedup_keeps_only_first_line_of_each_component(spark):
    notice = "Copyright 2020 by the made-up press"
    long_line = random_text(1, 20_000)
    cases = [
        (2, f"own line\n  {notice}\r\n\nYes", "own line\n\nYes", [1]),
        (1, f"{notice}\nshort\n\n\nshort\nshirt", f"{notice}\nshort\n\n\nshirt", [4]),
        (3, notice.replace("2020", "2031"), "", [0]),
        # Transitive match: four edits from the original notice, but only two from the previous variant.
        (4, notice.replace("2020", "1931") + "\nYes\nNo", "No", [0, 1]),
        (5, notice.replace("2020", "7777"), notice.replace("2020", "7777"), []),
        (6, long_line, long_line, []),
        (7, f"X{long_line}Y\nrest", "rest", [0]),
        (8, "again\nagain", "again", [1]),
        (8, "again\nagain", "again", [1]),
        (None, "No\nlast", "last", [0]),
        *[(doc_id, text, text, []) for doc_id, text in make_edge_case_rows()],
    ]
    docs = documents(spark, [case[:2] for case in cases])
    deduplicated = dedup_lines(docs)
    assert deduplicated.columns == [*docs.columns, "removed_lines"]
    expected = [(doc_id, text, removed, "extra") for doc_id, _, text, removed in cases]
    assert collect_sorted(
        deduplicated.select("doc_id", "text", "removed_lines", "removed")
    ) == sort_rows(expected)
