"""Locate and read the input tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.models import RankingModel, union_rankings
from shelfrank.schemas import TABLE_SCHEMAS, cast_by_name
from shelfrank.sources import folders
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.versioned_table import VersionedTable, is_versioned

CATALOG_PREFIX = "table:"
CSV_SUFFIXES = (".csv", ".csv.gz")

STREAM_OPTIONS = {
    # Limit the micro-batch size when a job starts with a large backlog.
    "maxFilesPerTrigger": 5000,
    # By default, Spark ignores files more than a week older than the latest file.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table and cast the columns defined in ``schema``, matching them by name.

    ``location`` is ``table:NAME`` for a table in the session catalog, a path or glob ending in
    ``.csv`` or ``.csv.gz`` for CSV files with headers, or any other path for Parquet. For a
    versioned table, such as a compacted log, the current version is read.
    """
    if location.startswith(CATALOG_PREFIX):
        return cast_by_name(spark.table(location.removeprefix(CATALOG_PREFIX)), schema)
    if location.rstrip("/").endswith(CSV_SUFFIXES):
        return read_csv(spark, location, schema)
    if is_versioned(spark, location):
        return cast_by_name(VersionedTable.open(spark, location).read(), schema)
    return cast_by_name(spark.read.parquet(location), schema)


def stream_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream the Parquet file at ``location``, or all existing and new files under it, without copying data."""
    if is_versioned(spark, location):
        raise ValueError(
            f"{location} is updated in place, so a stream of its files would repeat rows"
        )
    is_partitioned = any(
        name.partition("=")[0] in schema.names
        for name in folders.list_folder(spark, location)
    )
    if not folders.is_folder(spark, location):
        # Spark can only stream a single file if its path is a glob pattern.
        parent, _, name = location.rpartition("/")
        location = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        **STREAM_OPTIONS, recursiveFileLookup=not is_partitioned
    )
    return reader.parquet(location).select(schema.names)


class Tables(Mapping[str, DataFrame]):
    """The tables in a data folder, each stored as ``NAME.parquet``, ``NAME.csv`` or a Parquet folder ``NAME``.

    Tables are loaded lazily, so the folder only needs to contain those that a job reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = TABLE_SCHEMAS[name]
            self._opened[name] = read_table(self.spark, self.locate(name), schema)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    @property
    def advertisers(self) -> DataFrame:
        """The list of active advertisers."""
        return self["advertiser_ids"]

    @property
    def ads(self) -> DataFrame:
        """The ad event log."""
        return self["ads_views"]

    @property
    def views(self) -> DataFrame:
        """The product view log."""
        return self["product_views"]

    def history(self, model: RankingModel) -> DataFrame:
        """Return the published rankings for ``model``."""
        return self[model.table]

    def histories(self) -> DataFrame:
        """Return the union of both models' published rankings."""
        return union_rankings(self.history)

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a streaming DataFrame."""
        return stream_table(self.spark, self.locate(name), TABLE_SCHEMAS[name])

    def locate(self, name: str) -> str:
        """Resolve a table name to its path."""
        for suffix in (".parquet", *CSV_SUFFIXES, ""):
            location = f"{self.data_dir}/{name}{suffix}"
            if folders.exists(self.spark, location):
                return location
        raise FileNotFoundError(f"There is no table {name} in {self.data_dir}")
