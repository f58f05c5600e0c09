"""Toxicity scoring with a learned lexicon, fuzzy matching and context-aware term weights."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.abuse_context import TOKEN, context_factors, fold_case
from shelfrank.llm.corpus import select_utf8_texts
from shelfrank.llm.fuzzy_lexicon import (
    SUFFIX_WILDCARD,
    FuzzyLexicon,
    allowed_edits,
    normalize_leetspeak,
)
from shelfrank.llm.tasks import Batches, WordCache, map_batches, map_texts, records
from shelfrank.sources.workspace import materialize

# Model size limits.
MAX_TERMS = 20_000
MAX_HARMLESS_WORDS = 200_000
MAX_WORD_CHARS = 40

# A term's strength is the probability that it alone makes a text toxic.
MIN_STRENGTH, MAX_STRENGTH = 0.6, 0.9
STEM_CHARS = range(4, 9)
# Minimum number of distinct characters that must follow a stem in toxic texts.
MIN_BRANCHES = 3
# Priors: the fraction of a term's occurrences that are misspelt, and the evidence multiplier per edit.
MISSPELT_SHARE, EDIT_FACTOR = 0.1, 0.4

# Prior log-odds weights: intercept, log total evidence and log evidence density.
PRIOR_WEIGHTS = (-4.0, 1.0, 5.0)
# Density is evidence per 100 words, smoothed by adding this many words to the text length.
DENSITY_PADDING = 50
FIT_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of per-term ``evidence`` by edit distance, with an allowlist of ``harmless`` near matches.

    The ``weights`` convert a text's total evidence and evidence density into log-odds.
    """

    evidence: dict[str, list[float]]
    harmless: frozenset[str]
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the ``terms`` matched in its full text.

        Each match adds evidence, down-weighted if the term is misspelt, quoted, reported or negated.
        The score depends only on the text. Null and empty texts get the same low score as any text
        without matches. Duplicate rows and null ids are scored like any other, other columns are
        ignored, and empty input gives empty output.
        """
        logit = sum(
            weight * F.col("features")[index]
            for index, weight in enumerate(self.weights)
        )
        return self.measure(select_utf8_texts(docs)).select(
            "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "terms"
        )

    def measure(self, texts: DataFrame) -> DataFrame:
        """Replace the last column (UTF-8 text) with its extracted ``features`` and matched ``terms``."""
        lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(
            (self.evidence, self.harmless)
        )
        return map_texts(
            texts,
            "features array<double>, terms array<string>",
            lambda: _build_feature_extractor(*lexicon_broadcast.value),
        )


def fit_toxicity_model(
    examples: DataFrame, known_terms: Iterable[str] = (), max_terms: int = MAX_TERMS
) -> ToxicityModel:
    """Fit a model on ``labels.sample_training_examples``, adding any ``known_terms`` (a trailing ``*`` marks a stem).

    Selects up to ``max_terms`` words and stems most significantly associated with toxic texts. No
    terms are learned unless the examples include both labels.
    """
    examples = materialize(examples.select("label", "text"), "examples")
    vocabulary = materialize(_build_vocabulary(examples), "vocabulary")
    term_stats = {
        term: (strength, count)
        for term, strength, count in _select_toxic_terms(vocabulary, max_terms)
    }
    for term in map(str.casefold, known_terms):
        term_stats[term] = MAX_STRENGTH, term_stats.get(term, (0, 0))[1]

    near_matches = materialize(
        _find_harmless_matches(vocabulary, list(term_stats)), "lookalikes"
    )
    harmless_rows = (
        near_matches.orderBy(F.desc("clean"), "word")
        .limit(MAX_HARMLESS_WORDS)
        .select("word")
        .collect()
    )
    # Good-Turing: estimate the frequency of unseen harmless near matches from those seen exactly once.
    singleton_counts = (
        near_matches.filter(F.col("clean") == 1)
        .groupBy("term", "edits")
        .count()
        .collect()
    )
    unseen_counts = Counter(
        {(term, edits): count for term, edits, count in singleton_counts}
    )

    def compute_evidence(term: str, edits: int) -> float:
        strength, toxic_count = term_stats[term]
        misspellings = MISSPELT_SHARE * (toxic_count + 1)
        return (
            -math.log1p(-strength)
            * EDIT_FACTOR**edits
            * misspellings
            / (misspellings + unseen_counts[term, edits])
        )

    evidence = {
        term: [
            compute_evidence(term, edits) for edits in range(allowed_edits(term) + 1)
        ]
        for term in term_stats
    }
    model = ToxicityModel(evidence, frozenset(word for (word,) in harmless_rows))
    return replace(model, weights=_fit_weights(model.measure(examples)))


def _build_feature_extractor(
    evidence: dict[str, list[float]], harmless: frozenset[str]
) -> Callable[[bytes], tuple]:
    """Build a function that extracts the features and matched terms from one text."""
    lexicon = FuzzyLexicon(evidence)
    match_cache = WordCache(
        lambda word: None if word in harmless else lexicon.match(word)
    )

    def extract_features(data: bytes) -> tuple[list[float], list[str]]:
        text = fold_case(data)
        token_matches = list(map(match_cache.__getitem__, TOKEN.findall(text)))
        hits = dict(compress(enumerate(token_matches), token_matches))
        weighted_hits = zip(hits.values(), context_factors(text, hits))
        total_evidence = sum(
            evidence[term][edits] * factor for (term, edits), factor in weighted_hits
        )
        density = 100 * total_evidence / (len(token_matches) + DENSITY_PADDING)
        return [1.0, math.log1p(total_evidence), math.log1p(density)], sorted(
            {term for term, _ in hits.values()}
        )

    return extract_features


def _fit_weights(features_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on a histogram of the rounded features, regularized towards ``PRIOR_WEIGHTS``."""
    rounded_features = F.transform("features", lambda value: F.round(value, 1))
    histogram = sorted(features_df.groupBy(rounded_features, "label").count().collect())
    if not histogram:
        return PRIOR_WEIGHTS
    features, labels, counts = map(np.array, zip(*histogram))
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(FIT_STEPS):
        # The Jaakkola-Jordan bound on the curvature guarantees that every step improves the objective.
        logits = features @ weights
        abs_logits = np.maximum(np.abs(logits), 1e-6)
        curvature = features.T * (
            counts * np.tanh(abs_logits / 2) / (2 * abs_logits)
        ) @ features + np.eye(len(weights))
        weights = np.linalg.solve(
            curvature, features.T @ (counts * (labels - 0.5)) + PRIOR_WEIGHTS
        )
    return tuple(weights.tolist())


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in ``clean`` and ``toxic`` texts.

    Toxic occurrences are deduplicated by their pair of neighbouring words, so that many copies of
    one toxic text do not turn its rare words into terms.
    """

    def extract_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            clean_counts, toxic_pairs = Counter(), set()
            for label, text in records([batch]):
                words = TOKEN.findall(fold_case(text))
                if label:
                    toxic_pairs.update(
                        zip(words, map(" ".join, zip(["", *words], [*words[1:], ""])))
                    )
                else:
                    clean_counts.update(words)
            columns = {
                "word": pa.array(
                    [*clean_counts, *(word for word, _ in toxic_pairs)], pa.string()
                ),
                "context": pa.array(
                    [None] * len(clean_counts)
                    + [context for _, context in toxic_pairs],
                    pa.string(),
                ),
                "clean": pa.array(
                    [*clean_counts.values()] + [0] * len(toxic_pairs), pa.int64()
                ),
            }
            yield pa.record_batch(columns)

    occurrences = map_batches(
        examples, extract_occurrences, "word string, context string, clean long"
    )
    count_exprs = [
        F.count_distinct("context").alias("toxic"),
        F.sum("clean").alias("clean"),
    ]
    return (
        occurrences.filter(F.length("word") <= MAX_WORD_CHARS)
        .groupBy("word")
        .agg(*count_exprs)
    )


def _select_toxic_terms(
    vocabulary: DataFrame, max_terms: int
) -> list[tuple[str, float, int]]:
    """Return (term, strength, toxic count) for the words and stems significantly associated with toxic texts."""
    toxic, clean = F.col("toxic"), F.col("clean")
    vocab_size, total_toxic, total_clean = vocabulary.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not total_toxic or not total_clean:
        return []
    base_rate = total_toxic / (total_toxic + total_clean)

    def make_entry(term: Column, next_character: Column) -> Column:
        return F.struct(term.alias("term"), next_character.alias("branch"))

    word = F.col("word")
    stems = [
        make_entry(
            F.concat(word.substr(1, n), F.lit(SUFFIX_WILDCARD)), word.substr(n + 1, 1)
        )
        for n in STEM_CHARS
    ]
    entries = vocabulary.select(
        "*", F.inline(F.array(make_entry(word, F.lit("")), *stems))
    )
    entries = entries.filter((F.col("term") == word) | (F.col("branch") != ""))
    branches = entries.groupBy("term", "branch").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    candidates = branches.groupBy("term").agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        F.count_if(toxic > 0).alias("branches"),
    )

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_rate)
        ).otherwise(0.0)

    llr = log_likelihood_ratio(toxic, base_rate) + log_likelihood_ratio(
        clean, 1 - base_rate
    )
    strength = (toxic / (toxic + clean + 1) - base_rate) / (1 - base_rate)
    is_word_or_valid_stem = ~F.col("term").endswith(SUFFIX_WILDCARD) | (
        F.col("branches") >= MIN_BRANCHES
    )
    significant = candidates.filter(
        is_word_or_valid_stem
        & (strength >= MIN_STRENGTH)
        & (llr >= math.log(vocab_size))
    )
    top_terms = significant.orderBy(llr.desc(), "term").limit(max_terms)
    rows = top_terms.select(
        "term", F.least(strength, F.lit(MAX_STRENGTH)), toxic
    ).collect()
    return [
        (normalize_leetspeak(term), strength, toxic_count)
        for term, strength, toxic_count in reversed(rows)
    ]


def _find_harmless_matches(vocabulary: DataFrame, terms: list[str]) -> DataFrame:
    """Find words that occur mostly in clean texts and match a ``term`` with one or more ``edits``."""

    def build_matcher() -> Callable[[str], tuple[str | None, int]]:
        lexicon = FuzzyLexicon(terms)
        return lambda word: lexicon.match(word) or (None, 0)

    mostly_clean = vocabulary.filter(F.col("clean") >= F.col("toxic"))
    words = mostly_clean.select("word", "clean", F.col("word").alias("text"))
    return map_texts(words, "term string, edits int", build_matcher).filter(
        F.col("edits") > 0
    )
