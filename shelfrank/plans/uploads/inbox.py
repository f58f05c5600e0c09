"""Read a folder of CSV files as uploads, splitting large files across tasks."""

from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.plans.uploads.parsing import DATASETS, RECORDS_PER_CHUNK
from shelfrank.sources import folders
from shelfrank.sources.csv_records import read_records
from shelfrank.sources.workspace import materialize

MAX_WHOLE_BYTES = 32 << 20


def read_upload_folder(
    spark: SparkSession, folder: str, max_whole_bytes: int = MAX_WHOLE_BYTES
) -> DataFrame:
    """Read every file under ``folder``, including empty files, as an upload named by its relative path.

    ``dataset`` is the last dataset name in that path (case-insensitive), or null if there is none.
    ``file_id`` is a hash of the relative path and the content, so a file keeps its ID when restored or
    copied with its folder, and gets a new one when modified. Following Spark's convention, names
    starting with a dot or an underscore mark metadata or in-progress files and are skipped.

    Files larger than ``max_whole_bytes`` are never loaded whole by one task. They are read in splits and
    returned as chunks, one per row, that each repeat the header and load the same as the whole file.
    Their IDs ignore record order, so use the same limit for every load into a given warehouse.
    """
    root = folders.qualify_path(spark, folder)
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    file_name = F.substr("path", F.lit(len(root) + 2)).alias("file_name")
    is_large = F.col("length") > max_whole_bytes
    small_files_df = files_df.filter(~is_large).select(file_name, "content")
    # Spark lists zero-byte files but returns no rows for them.
    root_depth = urlsplit(quote(root, safe=":/")).path.count("/")
    file_names = [
        unquote(urlsplit(uri).path).split("/", root_depth + 1)[-1]
        for uri in files_df.inputFiles()
    ]
    listing_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    empty_files_df = listing_df.join(
        files_df.select(file_name), "file_name", "left_anti"
    ).withColumn("content", F.lit(b""))
    uploads_df = small_files_df.unionByName(empty_files_df).withColumns(
        {
            "digest": F.sha2("content", 256),
            "first_piece": F.lit(0),
            "content": F.col("content").cast("string"),
        }
    )

    large_files_df = files_df.filter(is_large).select(
        F.col("_metadata.file_path").alias("file"), file_name
    )
    if not large_files_df.isEmpty():
        lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        records_df = read_records(
            lines_df.filter(F.col("_metadata.file_size") > max_whole_bytes),
            strict=False,
        )
        uploads_df = uploads_df.unionByName(
            _build_chunks_with_header(large_files_df, records_df)
        )

    dataset = F.nullif(
        F.regexp_extract(F.lower("file_name"), f"(?s).*({'|'.join(DATASETS)})", 1),
        F.lit(""),
    )
    file_id = F.xxhash64("file_name", "digest")
    return uploads_df.select(
        file_id.alias("file_id"),
        dataset.alias("dataset"),
        "file_name",
        "content",
        "first_piece",
    )


def _build_chunks_with_header(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build at least one ``content`` chunk per file, with a ``digest`` that is independent of the input splits."""
    record = F.col("record")
    is_header = F.col("is_header")
    chunks_df = records_df.groupBy(
        "file", F.floor(F.col("line") / RECORDS_PER_CHUNK).alias("first_piece")
    ).agg(
        F.max(F.when(is_header, record)).alias("header"),
        F.array_join(F.collect_list(F.when(~is_header, record)), "\r\n").alias("body"),
        F.sum(F.xxhash64(record, is_header).cast("decimal(28, 0)")).alias("digest"),
    )
    chunks_df = materialize(
        chunks_df.unionByName(files_df, allowMissingColumns=True), "upload-pieces"
    )
    file_metadata_df = chunks_df.groupBy("file").agg(
        F.max("file_name").alias("file_name"),
        F.max("header").alias("header"),
        F.sum("digest").alias("digest"),
    )
    return skew_join(
        chunks_df.select("file", "first_piece", "body"), file_metadata_df, ["file"]
    ).select(
        "file_name",
        F.col("digest").cast("string"),
        F.coalesce("first_piece", F.lit(-1)).alias("first_piece"),
        F.concat_ws("\r\n", "header", "body").alias("content"),
    )
