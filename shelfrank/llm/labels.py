"""Train/holdout split and sampling of labelled examples for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import select_utf8_texts
from shelfrank.operators.numbering import first_row_per_group
from shelfrank.schemas import require_columns

FOLDS, HELD_OUT_FOLD = 4, 2
MAX_EXAMPLES = 40_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% held out for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD,
        F.lit(False),
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` documents from the training split as ``doc_id``, ``label`` and binary ``text``.

    Sampling uses a hash of the id, so it is deterministic. Only labels 0 and 1 are used, ids with
    conflicting labels are dropped, and rows are deduplicated by id. Capping the sample size allows
    the labels to be broadcast, which avoids shuffling the corpus.
    """
    doc_id, label = F.col("doc_id"), F.col("label")
    require_columns(labels, "doc_id", label_col)
    train_labels = labels.select(
        doc_id.cast("long"), F.col(label_col).cast("int").alias("label")
    )
    train_labels = train_labels.filter(
        doc_id.isNotNull() & ~is_held_out(doc_id) & label.isin(0, 1)
    )
    label_ranges = train_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    sample = (
        label_ranges.filter(label == F.col("highest"))
        .orderBy(F.xxhash64(doc_id), doc_id)
        .limit(max_examples)
    )
    examples = select_utf8_texts(docs).join(F.broadcast(sample), "doc_id")
    return first_row_per_group(examples, ["doc_id"], [F.xxhash64("text")]).select(
        "doc_id", "label", "text"
    )
