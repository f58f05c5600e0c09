"""Queries that run the operators with production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import piece_codec, quality_rules
from shelfrank.llm.columns import split_words
from shelfrank.llm.corpus import read_corpus_table
from shelfrank.llm.labels import is_held_out, sample_training_examples
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import Mixture, plan_mix, round_robin_weights
from shelfrank.llm.neighbours import nearest_neighbours
from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.quality_classifier import fit_quality_model
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.substring_dedup import dedup_substrings
from shelfrank.llm.token_counts import ByteBpe, count_tokens
from shelfrank.llm.toxicity import fit_toxicity_model
from shelfrank.sources.workspace import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3
QUERY_EVERY, NEIGHBOURS = 100, 10
TRAINING_MIXTURE = Mixture(round_robin_weights([5, 2, 1]), scale=1.5, max_epochs=2)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on a 75% training split and score all documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(sample_training_examples(docs, labels, "quality"))
    return _predictions(model.score(docs), QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule ledger and return each document's metrics and result under the default policy."""
    policy_results = quality_rules.apply_policy(_materialize_ledger(spark, data_dir))
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failures"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [name for name in policy_results.columns if name not in leading_cols]
    return policy_results.withColumn("base_failed", base_failed).select(
        *leading_cols, *other_cols
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by toggling each quality rule under each policy."""
    return quality_rules.rule_ablations(_materialize_ledger(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = dedup_substrings(read_corpus_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    with_counts = deduplicated.select(
        "doc_id", n_removed.alias("n_removed"), split_words(F.col("text")).alias("kept")
    )
    n_words = F.size("kept") + F.col("n_removed")
    return with_counts.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        _digest(F.col("kept")).alias("kept_sha256"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS token, decode it, and hash both the token ids and the decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = piece_codec.encode(
        read_corpus_table(spark, data_dir, "documents"), model, add_end=True
    )
    return piece_codec.decode(encoded, model).select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for a decoded row's token count and the SHA-256 digests of its ``ids`` and ``text``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE)
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    tokenizer = ByteBpe.load(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on a 75% training split and score all documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(sample_training_examples(docs, labels, "toxic"))
    return _predictions(model.score(docs), TOXICITY_THRESHOLD)


QUERIES = (
    simhash_groups,
    line_dedup,
    quality_scores,
    quality_verdicts,
    quality_rule_ablations,
    substring_dedup,
    sentencepiece_round_trip,
    embedding_neighbours,
    source_mix,
    token_counts,
    toxicity_scores,
)


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality_rules.rule_ledger(read_corpus_table(spark, data_dir, "documents")),
        "rule-ledger",
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = is_held_out(F.col("doc_id"))
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, " "), 256)
