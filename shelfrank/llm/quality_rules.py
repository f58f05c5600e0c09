"""Heuristic quality rules, with results recorded in a ledger table. Uses only built-in Spark functions.

Scanning the text is the expensive step, so it happens once: the ledger stores each document's
metrics and a bitmask of failed rules. Policies and ablations are bitwise operations on that
small table, so they can change without another pass over the corpus.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    text_or_empty,
    split_words,
)
from shelfrank.schemas import require_columns

REPEAT_WINDOW = 8

SYMBOL = r"[#*$%&|<>]"
WORD_WITHOUT_LETTERS = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)
BULLET_START = r"^\s*+[-*•‣◦]\s"
ELLIPSIS_END = r"(\.\.\.|…)$"


@dataclass(frozen=True)
class QualityRule:
    """A predicate on document metrics. Stored ledgers depend on ``bit``, so assign a new bit when a rule changes."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


RULES = (
    QualityRule(0, "too_short", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        1, "repeated_passages", _exceeds_percent(30, "n_repeat_words", "n_words")
    ),
    QualityRule(2, "symbols", _exceeds_percent(25, "n_symbols", "n_words")),
    QualityRule(
        3, "short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
    QualityRule(
        4, "long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]
    ),
    QualityRule(5, "shouting", _exceeds_percent(50, "n_capitals", "word_chars")),
    QualityRule(6, "stutter", _exceeds_percent(30, "n_echo_words", "n_words")),
    QualityRule(
        7, "few_letters", _exceeds_percent(30, "n_letterless_words", "n_words")
    ),
    QualityRule(8, "repeated_lines", _exceeds_percent(30, "n_dup_lines", "n_lines")),
    QualityRule(9, "bullet_list", _exceeds_percent(90, "n_bullet_lines", "n_lines")),
    QualityRule(10, "teasers", _exceeds_percent(30, "n_ellipsis_lines", "n_lines")),
    QualityRule(11, "too_long", lambda metrics: metrics["n_words"] > 100_000),
)


def rule_bitmask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    masks_by_name = {rule.name: 1 << rule.bit for rule in RULES}
    names = set(names)
    if unknown := names - masks_by_name.keys():
        raise ValueError(
            f"Unknown rules {sorted(unknown)}; there are {list(masks_by_name)}"
        )
    return sum(masks_by_name[name] for name in names)


@dataclass(frozen=True)
class Policy:
    """A versioned filter that rejects documents failing any rule in ``mask``."""

    version: str
    mask: int

    def adding(self, version: str, *rules: str) -> "Policy":
        """Return a new policy version that also enforces ``rules``."""
        return Policy(version, self.mask | rule_bitmask(rules))

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1-base", rule_bitmask(["too_short", "repeated_passages"]))
DEFAULT_POLICY = BASE_POLICY.adding(
    "v2-junk",
    "symbols",
    "short_words",
    "long_words",
    "shouting",
    "stutter",
    "few_letters",
)
STRICT_POLICY = DEFAULT_POLICY.adding(
    "v3-prose", "repeated_lines", "bullet_list", "teasers", "too_long"
)
POLICIES = (BASE_POLICY, DEFAULT_POLICY, STRICT_POLICY)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, metrics, and the ``evaluated`` and ``failures`` rule bitmasks.

    Null text is treated as empty, and both fail ``too_short``. Texts are never truncated, and no
    shuffle is needed. A value exactly at a rule's threshold passes. Duplicate rows and null ids
    each get an entry, other columns are ignored, and empty input produces empty output.
    """
    rule_results = _evaluate_rules(require_columns(docs, "doc_id"), F.col("doc_id"))
    evaluated_mask = F.lit(rule_bitmask(rule.name for rule in RULES)).cast("long")
    return rule_results.select(
        "doc_id", "measured.*", evaluated_mask.alias("evaluated"), "failures"
    )


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the ``policy`` version and ``kept`` flag. The query fails on entries that predate an enforced rule."""
    all_evaluated = F.col("evaluated").bitwiseAND(policy.mask) == policy.mask
    missing_rule_error = F.raise_error(
        f"The ledger lacks a rule of policy {policy.version}"
    )
    passes_policy = F.when(all_evaluated, policy.keeps(F.col("failures"))).otherwise(
        missing_rule_error
    )
    return ledger.withColumns({"policy": F.lit(policy.version), "kept": passes_policy})


def filter_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``policy`` in a single scan, preserving all columns."""
    rule_results = _evaluate_rules(docs, F.struct("*").alias("row"))
    return rule_results.filter(policy.keeps(F.col("failures"))).select("row.*")


def rule_ablations(
    ledger: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Measure the impact of each ``rule`` under each ``policy``, aggregating the ledger once by failure bitmask.

    ``n_failing`` counts documents that fail the rule. ``n_decided`` and ``words_decided`` count the documents
    and words whose outcome would change if the rule were disabled (when ``enforced``) or enabled (when not).
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(bool(policy.mask >> rule.bit & 1)).alias("enforced"),
            F.lit(1 << rule.bit).alias("bit"),
            F.lit(policy.mask | 1 << rule.bit).alias("mask"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = F.col("failures").bitwiseAND(F.col("bit")) != 0
    is_only_failure = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("*", F.inline(F.array(ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_if("documents", fails_rule).alias("n_failing"),
            sum_if("documents", is_only_failure).alias("n_decided"),
            sum_if("words", is_only_failure).alias("words_decided"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` column, the ``measured`` metrics struct and the ``failures`` bitmask.

    Spark does not inline expressions across a generator, so exploding a one-element array evaluates each step once.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_struct = F.struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    parsed = require_columns(docs, "text").select(
        passthrough, F.inline(F.array(text_struct))
    )
    metrics = _text_metrics(F.col("text"), F.col("words"), F.col("lines"))
    metrics_struct = F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )
    with_metrics = parsed.select(
        parsed.columns[0], F.explode(F.array(metrics_struct)).alias("measured")
    )
    failure_bits = [
        F.shiftleft(rule.fails(F.col("measured")).cast("long"), rule.bit)
        for rule in RULES
    ]
    return with_metrics.withColumn("failures", sum(failure_bits))


def _text_metrics(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    def ends_with_ellipsis(line: Column) -> Column:
        return F.right(F.btrim(line, F.lit(WHITESPACE_CHARS)), F.lit(3)).rlike(
            ELLIPSIS_END
        )

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_letterless_words": F.regexp_count(text, F.lit(WORD_WITHOUT_LETTERS)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_START))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first window has no predecessor; ``least`` skips the null, so its full length is counted.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    window_starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        window_starts,
        lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " "),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_repeated_words)
    ).otherwise(0)
