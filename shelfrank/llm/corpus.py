"""Read the corpus tables and join small per-document results back to their documents.

A document is keyed by both its id and its text, so ids may be null or non-unique.
Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shelfrank.llm.columns import text_or_empty
from shelfrank.operators.joins import skew_join, sieve
from shelfrank.operators.sizing import fits_one_split
from shelfrank.schemas import COUNT, TEXT, make_schema, require_columns
from shelfrank.sources.tables import Tables, read_table

CORPUS_SCHEMAS = {
    "documents": make_schema(
        doc_id=COUNT, text=TEXT, lang=TEXT, source=TEXT, n_chars=COUNT
    ),
    "labels": make_schema(doc_id=COUNT, quality=IntegerType(), toxic=IntegerType()),
    "embeddings": make_schema(vec_id=COUNT),
}

# A non-null composite key that sorts documents by id, with null ids last.
DOC_KEY = ["doc_order", "text_hash"]
MAX_DOC_ORDER = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory.

    Text costs far more to process than to shuffle, so a corpus of one small file is repartitioned across all cores.
    """
    df = read_table(spark, Tables(spark, data_dir).locate(name), CORPUS_SCHEMAS[name])
    if name == "documents" and fits_one_split(df) and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ORDER)).alias(
            "doc_order"
        ),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and, last, ``text`` as non-null UTF-8 bytes."""
    text = text_or_empty().cast("binary").alias("text")
    return require_columns(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), *extra_cols, text
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``DOC_KEY``, with its original columns in a ``row`` struct to avoid name collisions."""
    return require_columns(docs, "doc_id", "text").select(
        *doc_key_columns(), F.struct("*").alias("row")
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``with_doc_key(docs)`` to ``annotations`` with a ``left`` or ``inner`` join.

    ``annotations`` must be materialized and have one row per ``DOC_KEY``.
    Only documents that may have an annotation are shuffled.
    """
    candidates, unmatched = sieve(with_doc_key(docs), annotations, DOC_KEY)
    joined = skew_join(candidates, annotations, DOC_KEY, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
