"""Test quality metrics against a Python reference, and policies and ablations on handwritten cases."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import quality_rules as rules
from tests.llm.support import documents, make_edge_case_rows, random_text, split_words
from tests.support import sort_rows, physical_plan, collect_sorted

# Synthetic texts, each paired with the rules it is expected to fail.
EIGHT = random_text(1, 8)
FIFTEEN = random_text(2, 15)
CASES = [
    (random_text(3, 20), []),
    (random_text(3, 19), ["too_short"]),
    (None, ["too_short"]),
    (f"{FIFTEEN} {random_text(4, 70)} {FIFTEEN}", []),
    (f"{FIFTEEN} {random_text(4, 69)} {FIFTEEN}", ["repeated_passages"]),
    (random_text(5, 40).replace(" ", "### "), ["symbols"]),
    (random_text(6, 40).replace(" ", " | "), ["symbols", "few_letters"]),
    (" ".join("abcdefghijklmnopqrstuvwxyz"), ["short_words"]),
    (" ".join(word * 9 for word in random_text(7, 30).split()), ["long_words"]),
    (random_text(8, 40).upper(), ["shouting"]),
    (" ".join(f"{word} {word}" for word in random_text(9, 20).split()), ["stutter"]),
    (random_text(10, 40) + "\nmenu\n \nmenu\nmenu", ["repeated_lines"]),
    ("\n".join(f"• {random_text(seed, 9)}" for seed in range(20, 25)), ["bullet_list"]),
    ("\n".join(f"{random_text(seed, 9)}... " for seed in range(30, 35)), ["teasers"]),
]


def reference_measurements(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "<\n"], [9, 5, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, "a " * 8, "a " * 9, f"{EIGHT}\n{EIGHT}", "b " * 100_001]),
        *make_edge_case_rows(),
    ]
    ledger = rules.rule_ledger(documents(spark, rows))
    metrics_df = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_sorted(metrics_df) == sort_rows(
        (doc_id, *reference_measurements(text)) for doc_id, text in rows
    )


def test_each_text_fails_only_expected_rules(docs):
    expected = [
        (doc_id, rules.rule_bitmask(failed_rules))
        for doc_id, (_, failed_rules) in enumerate(CASES)
    ]
    assert (
        collect_sorted(rules.rule_ledger(docs).select("doc_id", "failures")) == expected
    )


def test_policies_require_only_persisted_ledger(spark, docs, tmp_path):
    rules.rule_ledger(docs).write.parquet(f"{tmp_path}/ledger")
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert [
        rules.apply_policy(ledger, policy).filter("kept").count()
        for policy in rules.POLICIES
    ] == [11, 5, 2]

    ablations = {
        row[:2]: row[2:] for row in collect_sorted(rules.rule_ablations(ledger))
    }
    assert ablations["v2-junk", "symbols"] == (True, 2, 1, 40)
    assert ablations["v1-base", "symbols"] == (False, 2, 2, 119)
    assert ablations["v2-junk", "few_letters"] == (True, 1, 0, 0)

    outdated_ledger = ledger.withColumn("evaluated", F.lit(rules.BASE_POLICY.mask))
    with pytest.raises(Exception, match="lacks a rule"):
        rules.apply_policy(outdated_ledger).collect()


def test_filter_preserves_columns_and_computes_metrics_once_without_udfs(docs):
    filtered_df = rules.filter_documents(docs)
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter("doc_id IN (0, 3, 11, 12, 13)")
    )
    plan = physical_plan(filtered_df)
    assert (
        plan.count("array_join(slice(") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
