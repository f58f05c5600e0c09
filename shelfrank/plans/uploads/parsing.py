"""Parse and validate uploaded CSV logs, each with its own header.

An upload is a single row with a ``dataset`` and the full file text in ``content``. Record boundaries
are found in one pass by one task. Parsing is several times more expensive, so records are first
split into chunks and repartitioned, letting many tasks parse a very large file. An upload may also
arrive pre-chunked as multiple rows, each with the header and a chunk index in ``first_piece``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.csv_text import field_value, split_fields, split_records
from shelfrank.functions.dates import try_parse_date
from shelfrank.operators.joins import skew_join
from shelfrank.operators.sizing import spread
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

DATASETS = ("ads_views", "product_views")

# Log columns in alphabetical order. The type column is required only for ad logs.
LOG_COLUMNS = ("advertiser_id", "date", "product_id", "type")

RECORDS_PER_CHUNK = 2000

ACCEPTED = "ok"
FILE_COLUMNS = ("file_id", "dataset", "file_name")
VALIDATION_COLUMNS = ("status", "missing", "records", "bad_dates")


class ValidatedUploads(NamedTuple):
    """Typed events from accepted uploads, validation results for all uploads, and the results for rejected ones."""

    events: DataFrame
    verdicts: DataFrame
    rejected: DataFrame


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse uploads into one row per chunk (``piece``), with its ``events`` and validation metrics.

    Each event holds a record's ``LOG_COLUMNS`` as strings and its parsed date in ``day``.
    ``missing`` lists the required columns absent from the file; ``records`` and ``bad_dates``
    count the chunk's records and unparseable dates.
    """
    record_fields = F.transform("_records", split_fields)
    raw_events = F.transform(
        record_fields,
        lambda record: F.struct(
            *[_extract_field(record, name) for name in LOG_COLUMNS]
        ),
    )
    events = F.transform(
        raw_events, lambda event: event.withField("day", try_parse_date(event["date"]))
    )
    parsed_df = _split_into_chunks(uploads_df).withColumn("events", events)

    missing_columns = [
        F.when(_is_required(name) & (F.col(_place(name)) < 0), name)
        for name in LOG_COLUMNS
    ]
    bad_dates = F.filter(
        "events", lambda event: event["date"].isNotNull() & event["day"].isNull()
    )
    return parsed_df.select(
        *FILE_COLUMNS,
        "piece",
        "events",
        F.concat_ws(",", *missing_columns).alias("missing"),
        F.size("events").alias("records"),
        F.size(bad_dates).alias("bad_dates"),
    )


def validate_files(chunks_df: DataFrame) -> DataFrame:
    """Return each file's chunk count (``pieces``) and ``VALIDATION_COLUMNS``.

    ``status`` is one of ``unknown_dataset``, ``missing_columns``, ``bad_date`` or ``ok``.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("records", "bad_dates")]
    files_df = chunks_df.groupBy(*FILE_COLUMNS, "missing").agg(
        *sum_exprs, F.count("*").alias("pieces")
    )
    rejection_reason = (
        F.when(F.col("dataset").isNull(), "unknown_dataset")
        .when(F.col("missing") != "", "missing_columns")
        .when(F.col("bad_dates") > 0, "bad_date")
    )
    return files_df.withColumn("status", rejection_reason.otherwise(ACCEPTED)).select(
        *FILE_COLUMNS, *VALIDATION_COLUMNS, "pieces"
    )


def parse_and_validate_uploads(uploads_df: DataFrame) -> ValidatedUploads:
    """Parse uploads once, and accept or reject each file as a whole."""
    records_df = parse_uploads(uploads_df).select(
        "*", F.posexplode_outer("events").alias("place", "event")
    )
    records_df = materialize(records_df.drop("events"), "records")
    chunks_df = records_df.filter(F.col("place").isNull() | (F.col("place") == 0))
    validation_df = materialize(validate_files(chunks_df), "verdicts")
    rejected_df = validation_df.filter(F.col("status") != ACCEPTED)

    # Most files have one chunk, so a chunk-level filter is enough. Only the few multi-chunk files need a join.
    rejected_multi_chunk_df = materialize(
        rejected_df.filter(F.col("pieces") > 1).select("file_id"), "spoiled-files"
    )
    is_valid_chunk = (
        F.col("dataset").isNotNull()
        & (F.col("missing") == "")
        & (F.col("bad_dates") == 0)
    )
    events_df = records_df.filter(F.col("place").isNotNull() & is_valid_chunk).select(
        "file_id",
        "dataset",
        "event.advertiser_id",
        "event.product_id",
        "event.type",
        F.col("event.day").alias("date"),
    )
    accepted_df = skew_join(
        events_df, rejected_multi_chunk_df, ["file_id"], "left_anti"
    )
    return ValidatedUploads(
        accepted_df, validation_df.drop("pieces"), rejected_df.drop("pieces")
    )


def _split_into_chunks(uploads_df: DataFrame) -> DataFrame:
    """Split each upload into one or more chunks of unparsed ``_records``, with the header index of each log column."""
    chunk_offset = (
        F.col("first_piece") if "first_piece" in uploads_df.columns else F.lit(0)
    )
    lines_df = uploads_df.select(
        *FILE_COLUMNS,
        chunk_offset.alias("_first"),
        split_records(F.col("content")).alias("_lines"),
    )
    header = F.transform(
        split_fields(F.coalesce(F.get("_lines", 0), F.lit(""))), field_value
    )
    column_indexes = [
        (F.array_position("_header", name).cast("int") - 1).alias(_place(name))
        for name in LOG_COLUMNS
    ]
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("_lines"), F.lit(2)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = F.posexplode(
        F.transform(
            chunk_starts, lambda start: F.slice("_lines", start, RECORDS_PER_CHUNK)
        )
    )
    chunks_df = lines_df.withColumn("_header", header).select(
        *FILE_COLUMNS, *column_indexes, "_first", chunks.alias("piece", "_records")
    )
    return spread(
        chunks_df.withColumn("piece", F.col("_first") + F.col("piece")),
        "file_id",
        "piece",
    )


def _place(name: str) -> str:
    """Return the name of the helper column holding the header index of log column ``name`` (-1 if absent)."""
    return f"_place_of_{name}"


def _extract_field(fields: Column, name: str) -> Column:
    return field_value(F.get(fields, _place(name))).alias(name)


def _is_required(name: str) -> Column:
    return F.col("dataset") == "ads_views" if name == "type" else F.lit(True)


@query
def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each uploaded log has the required columns and parseable dates."""
    return validate_files(parse_uploads(Tables(spark, data_dir)["log_files"])).select(
        "file_id", *VALIDATION_COLUMNS
    )
