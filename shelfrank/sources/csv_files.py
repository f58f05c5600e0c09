"""Read and write CSV files with headers so that values round-trip losslessly."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.csv_text import field_value, split_fields
from shelfrank.schemas import TEXT, cast_by_name
from shelfrank.sources.csv_records import read_records
from shelfrank.sources.workspace import materialize

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Spark reads a quoted empty string as null unless nullValue is set to something else.
# These Unicode noncharacters do not occur in text; an unquoted empty field is still read as null.
UNUSED_NULL_MARKER = "\ufdd0\ufdd1\ufdd2"

# Each output file is read back by a single task, so cap its row count regardless of partition size.
MAX_ROWS_PER_FILE = 250_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse CSV files with headers once, cast columns by name in any order, and materialize to scratch space.

    Large files are split across tasks, even if quoted fields contain line breaks. Columns not in
    ``schema`` remain strings, and IDs such as ``007`` and ``NA`` are preserved. Mismatched headers
    across files fail the job instead of loading values into the wrong columns.
    """
    records_df = read_records(spark.read.text(path, lineSep="\n"))
    column_names = F.transform(split_fields(F.col("record")), field_value)
    headers = [
        header
        for (header,) in records_df.filter("is_header")
        .select(column_names)
        .distinct()
        .take(2)
    ]
    if len(headers) != 1:
        raise ValueError(
            f"The CSV files {path} have {'different headers' if headers else 'no header'}: {headers}"
        )
    raw_schema = StructType(
        [
            StructField(name or f"_c{index}", TEXT)
            for index, name in enumerate(headers[0])
        ]
    )
    options = {
        key: str(value)
        for key, value in {**DIALECT, "nullValue": UNUSED_NULL_MARKER}.items()
    }
    parsed_df = records_df.filter("NOT is_header").select(
        F.inline(F.array(F.from_csv("record", raw_schema.toDDL(), options)))
    )
    return materialize(cast_by_name(parsed_df, schema), "csv-rows", compression="zstd")


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output by column name. Files are not split, since they are capped at ``MAX_ROWS_PER_FILE``."""
    return cast_by_name(_csv_reader(spark).csv(path), schema)


def read_fixed_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Like ``read_written_csv``, but for files that match ``schema`` exactly, which avoids an extra header scan.

    A mismatched header or a value of the wrong type fails the job.
    """
    return _csv_reader(spark).csv(path, schema, mode="FAILFAST")


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Overwrite ``folder`` with CSV files, each with a header and up to ``MAX_ROWS_PER_FILE`` rows.

    An empty DataFrame produces a header-only file. Output is uncompressed unless a ``compression`` codec such
    as ``gzip`` is given. For very wide rows, set ``spark.sql.files.maxRecordsPerFile`` to lower the row limit.
    """
    configured_limit = int(
        df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_rows = (
        configured_limit
        if 0 < configured_limit < MAX_ROWS_PER_FILE
        else MAX_ROWS_PER_FILE
    )
    writer = df.write.options(
        **DIALECT, **TIME_FORMATS, lineSep="\n", maxRecordsPerFile=max_rows
    )
    writer.csv(folder, mode="overwrite", compression=compression)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **DIALECT, multiLine=True, nullValue=UNUSED_NULL_MARKER, enforceSchema=False
    )
