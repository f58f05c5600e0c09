"""Resample corpus sources to target weights with capped water-filling, using only built-in Spark functions."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import text_or_empty, split_words
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import with_global_row_number
from shelfrank.schemas import require_columns
from shelfrank.sources.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

DRAW_BITS = 62


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    if min(weights) < 0:
        raise ValueError("A weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(sources, [F.asc_nulls_last("source")], "turn")
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("turn") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("turn")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Mixing config: sources split ``scale`` times the corpus word count by weight, each capped at ``max_epochs``."""

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "The scale cannot be negative, and at least one epoch must be allowed"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A source's ``target`` is its share of the word budget, capped at ``max_epochs`` epochs. Any excess is
    redistributed to the other sources by weight; if all are capped, the mix falls short of the budget.
    Every document is copied once per full epoch of its source. The remaining fractional epoch is
    sampled in seeded random order, which misses the target by at most half a document.

    A null source is treated like any other. Null and empty texts have no words and get no copies, and
    texts are never truncated. Rows with the same id (including null) and text are sampled together.
    Other columns are ignored, empty input produces empty output, and the result is deterministic.
    """
    plan = _assign_copy_counts(
        require_columns(docs, "doc_id", "text", "source"), mixture
    )
    return plan.select(
        "row.doc_id", "row.source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count from ``plan_mix``, preserving all columns."""
    plan = _assign_copy_counts(
        require_columns(docs, "doc_id", "text", "source"), mixture
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _assign_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        # Build a null-safe join key. The prefix keeps a null source distinct from an empty string.
        F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ).alias("source_key"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 64 - DRAW_BITS
        ).alias("draw"),
    )
    doc_sizes = materialize(
        keyed_docs.select("row.source", "source_key", "size", "draw"), "sizes"
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_targets(
        materialize(mixture.weighting(sources), "sources"), mixture
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = targets.withColumns(
        {"epochs": epochs, "remainder": F.col("target") - epochs * F.col("source_size")}
    )

    quotas = targets.join(
        _compute_sampling_cutoffs(doc_sizes, targets.select("source_key", "remainder")),
        "source_key",
        "left",
    )
    quotas = materialize(
        quotas.select("source_key", "source_size", "target", "epochs", "cutoff"),
        "quotas",
    )
    extra_copy = F.coalesce(F.col("draw") <= F.col("cutoff"), F.lit(False)).cast("int")
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return skew_join(keyed_docs, quotas, ["source_key"]).withColumn("copies", copies)


def _allocate_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target``, raising the water level (words per unit weight) until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight, next_cap_level = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.min(F.when(~is_capped, F.try_divide(cap, weight))),
        ).first()
        new_level = (
            (mixture.scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if new_level <= level or new_level < next_cap_level:
            return sources.withColumn(
                "target", F.least(cap, weight * max(level, new_level))
            )
        level = new_level


def _compute_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's ``draw`` cutoff at which the cumulative word count is closest to its ``remainder``.

    To avoid sorting a whole source, word counts are first aggregated into about sqrt(document count)
    ranges of ``draw``. Only the range that contains the cutoff is then sorted by individual draw.
    """
    range_bits = math.isqrt(doc_sizes.count()).bit_length()
    bucketed = doc_sizes.withColumn(
        "range", F.shiftright("draw", DRAW_BITS - range_bits)
    )
    range_totals = bucketed.groupBy("source_key", "range").agg(
        F.sum("size").alias("words")
    )
    cutoff_ranges = _find_cutoff_step(
        skew_join(range_totals, remainders, ["source_key"]), "range"
    ).drop("words")

    docs_in_range = skew_join(
        bucketed, materialize(cutoff_ranges, "ranges"), ["source_key", "range"]
    )
    draw_totals = docs_in_range.groupBy("source_key", "remainder", "draw").agg(
        F.sum("size").alias("words")
    )
    cutoff = F.col("draw") - (2 * F.col("remainder") < F.col("words")).cast("long")
    return _find_cutoff_step(draw_totals, "draw").select(
        "source_key", cutoff.alias("cutoff")
    )


def _find_cutoff_step(steps: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row where cumulative ``words`` first exceeds ``remainder``, with the remainder left at that row."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("words")
    steps = steps.withColumn("remainder", F.col("remainder") - preceding_words)
    return steps.filter(
        (F.col("remainder") >= 0) & (F.col("remainder") < F.col("words"))
    )
