"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage reads the full output of the previous one and is materialized as Parquet before the next
one starts, so executor loss recomputes at most part of one stage. All stages but the last conform to
the ``documents`` schema and drop extra columns. Every stage accepts nulls in any column, empty and very
long texts, duplicate rows and empty input; see each stage's operator for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import piece_codec
from shelfrank.llm.corpus import CORPUS_SCHEMAS, read_corpus_table
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import mix_documents
from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.quality_rules import filter_documents
from shelfrank.llm.queries import (
    PIECE_MODEL_FILE,
    TRAINING_MIXTURE,
    round_trip_digests,
    tokenizer_file,
)
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.schemas import conform_to_schema
from shelfrank.sources.workspace import materialize

DOCUMENTS = CORPUS_SCHEMAS["documents"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_documents(conform_to_schema(docs, DOCUMENTS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line and update ``n_chars`` of changed texts. No documents are dropped."""
    deduped_df = dedup_lines(conform_to_schema(docs, DOCUMENTS))
    n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return conform_to_schema(deduped_df.withColumn("n_chars", n_chars), DOCUMENTS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(conform_to_schema(docs, DOCUMENTS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mixture."""
    return mix_documents(conform_to_schema(docs, DOCUMENTS), TRAINING_MIXTURE)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's EOS-terminated token ``ids``, the token count, and digests of the ids and decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))
    decoded_df = piece_codec.decode(
        piece_codec.encode(docs, model, add_end=True), model
    )
    return decoded_df.select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
