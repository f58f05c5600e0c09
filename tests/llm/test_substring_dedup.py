"""Test substring deduplication and its count-min sketch against exact in-memory references."""

import math
import random
from collections import Counter

import pytest

from shelfrank.llm.count_min import build_repeat_sketch
from shelfrank.llm.substring_dedup import dedup_substrings
from tests.llm.support import documents, make_edge_case_rows, random_text, split_words
from tests.support import sort_rows, collect_sorted


def reference_dedup(rows: list[tuple], size: int) -> list[tuple]:
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized_docs):
        for start in range(len(words) - size + 1):
            first_seen.setdefault(tuple(words[start : start + size]), sort_key)
    result = []
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        starts = [
            pos
            for pos in range(len(words) - size + 1)
            if first_seen[tuple(words[pos : pos + size])] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        result.append(
            (
                doc_id,
                [word for pos, word in enumerate(words) if pos not in removed],
                sorted(removed),
            )
        )
    return sort_rows(result)


def outcome(deduped_df) -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            split_words(text),
            [pos for span in spans for pos in range(span.start, span.end)],
        )
        for doc_id, text, spans in deduped_df.collect()
    )


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(1)
    keys = [rng.randrange(100_000) for _ in range(20_000)] + [7] * 10_000
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    flagged = {
        key
        for (key,) in collect_sorted(
            build_repeat_sketch(keys_df, "key").maybe_repeated(keys_df, "key")
        )
    }
    repeated = {key for key, count in Counter(keys).items() if count > 1}
    assert repeated <= flagged and len(flagged - repeated) < 0.03 * len(set(keys))


def test_dedup_handles_threshold_length_passages_and_edge_cases(spark):
    passage = random_text(1, 50)
    unshared_passage = random_text(2, 80)
    rows = [
        (5, f"before {passage} after"),
        (2, passage),
        (6, " \n" + passage.replace(" ", "\t\n") + "\nkept  as\tis "),
        (7, passage.rpartition(" ")[0] + " different"),
        (8, passage.upper()),
        (9, f"{unshared_passage} {unshared_passage} {unshared_passage}"),
        (10, "a " * 300),
        (11, "b " + "a " * 60 + f"gap {passage} {passage}"),
        (12, random_text(901, 30_000)),
        (None, passage),
        *make_edge_case_rows(),
    ]
    deduped_df = dedup_substrings(documents(spark, rows))
    assert outcome(deduped_df) == reference_dedup(rows, 50)
    assert deduped_df.filter("doc_id = 6").first().text == " \nkept  as\tis "


@pytest.mark.parametrize(("size", "keys_per_block"), [(1, 4), (7, 4), (8, 10_000)])
def test_dedup_matches_reference_across_window_sizes_and_sketch_saturation(
    spark, size, keys_per_block
):
    rng = random.Random(size)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abc", k=rng.randrange(90))))
        for _ in range(100)
    ]
    assert outcome(
        dedup_substrings(documents(spark, rows), size, keys_per_block)
    ) == reference_dedup(rows, size)
