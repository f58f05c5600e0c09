"""Load uploaded CSV logs into typed tables, or compute rankings directly from them."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.catalog import query
from shelfrank.models import TOP_PRODUCTS
from shelfrank.plans.daily.run import DailyRun
from shelfrank.plans.uploads.parsing import DATASETS, parse_and_validate_uploads
from shelfrank.schemas import (
    COUNT,
    DAY,
    TEXT,
    conform_to_schema,
    make_schema,
    create_empty_df,
)
from shelfrank.session import run_concurrently, map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources import folders
from shelfrank.sources.snapshots import Snapshots
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import resolve_output_folder

EVENTS_SCHEMA = make_schema(
    file_id=COUNT,
    dataset=TEXT,
    advertiser_id=TEXT,
    product_id=TEXT,
    type=TEXT,
    date=DAY,
)
FILES_SCHEMA = make_schema(
    file_id=COUNT,
    dataset=TEXT,
    file_name=TEXT,
    status=TEXT,
    missing=TEXT,
    records=COUNT,
    bad_dates=COUNT,
)
QUARANTINE_SCHEMA = StructType([*FILES_SCHEMA, StructField("content", TEXT)])
UPLOAD_KEY = ["file_id", "file_name"]

# Fallback table for valid uploads whose dataset is not in DATASETS.
OTHER_DATASETS = "other_datasets"


@dataclass(frozen=True)
class LogWarehouse:
    """One typed table per dataset, a quarantine table and a ledger of processed files, all under ``path``.

    Each load writes a ``load=N`` partition to every table, ending with the ledger. A load is committed
    only once its ledger partition is complete; a retry reuses the load ID and overwrites any partial
    output from the failed attempt. As a result, each file is loaded exactly once.
    """

    spark: SparkSession
    path: str

    def ingest(self, uploads_df: DataFrame) -> None:
        """Load the uploads that are not yet in the ledger, parsing each once."""
        load_id = self._completed_loads()
        new_uploads_df = uploads_df.join(self.ledger(), UPLOAD_KEY, "left_anti")
        events_df, validation_df, rejected_df = parse_and_validate_uploads(
            new_uploads_df
        )
        if validation_df.isEmpty():
            return
        outputs = {
            dataset: events_df.filter(F.col("dataset") == dataset)
            for dataset in DATASETS
        }
        outputs[OTHER_DATASETS] = events_df.filter(~F.col("dataset").isin(*DATASETS))
        outputs["quarantine"] = conform_to_schema(
            uploads_df.join(rejected_df.drop("dataset"), UPLOAD_KEY), QUARANTINE_SCHEMA
        )
        map_concurrently(
            self.spark,
            lambda table: self._write(outputs[table], table, load_id),
            outputs,
        )
        self._write(validation_df, "ledger", load_id)

    def events(self, dataset: str) -> DataFrame:
        """Return the typed rows of a dataset."""
        return self._read(dataset, EVENTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return rejected files with their rejection reason and full content. Chunked uploads span multiple rows."""
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return all processed files, both accepted and rejected."""
        return self._read("ledger", FILES_SCHEMA)

    def _completed_loads(self) -> int:
        num_started = len(folders.list_folder(self.spark, f"{self.path}/ledger"))
        last_is_incomplete = num_started and not folders.exists(
            self.spark, f"{self._folder('ledger', num_started - 1)}/_SUCCESS"
        )
        return num_started - 1 if last_is_incomplete else num_started

    def _read(self, table: str, schema: StructType) -> DataFrame:
        paths = [
            self._folder(table, load_id) for load_id in range(self._completed_loads())
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(self, df: DataFrame, table: str, load_id: int) -> None:
        df.write.parquet(self._folder(table, load_id), mode="overwrite")

    def _folder(self, table: str, load_id: int) -> str:
        return f"{self.path}/{table}/load={load_id}"


def rank_from_uploads(
    uploads_df: DataFrame,
    advertisers_df: DataFrame,
    store: RankingStore,
    run_date: date,
) -> DataFrame:
    """Write a view ranking snapshot from the accepted view uploads, and a snapshot of the rejected files."""
    events_df, _, rejected_df = parse_and_validate_uploads(
        uploads_df.filter(F.col("dataset") == TOP_PRODUCTS.log)
    )
    rejected_snapshots = Snapshots(
        store.spark, f"{store.path}/snapshots/rejected_files", FILES_SCHEMA
    )
    run = DailyRun(
        {TOP_PRODUCTS.log: events_df, "advertiser_ids": advertisers_df}, store, run_date
    )
    run_concurrently(
        store.spark,
        lambda: rejected_snapshots.write(rejected_df, run_date),
        lambda: run.rank(TOP_PRODUCTS),
    )
    return run.snapshot(TOP_PRODUCTS)


@query
def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded logs into one typed table per dataset, quarantining files that fail validation."""
    warehouse = LogWarehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.ingest(Tables(spark, data_dir)["log_files"])
    return reduce(
        DataFrame.unionByName, map(warehouse.events, [*DATASETS, OTHER_DATASETS])
    )


@query
def top_products_from_files(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a CSV snapshot of the view ranking directly from raw CSV uploads."""
    tables = Tables(spark, data_dir)
    store = RankingStore(spark, resolve_output_folder(spark, output_dir))
    return rank_from_uploads(tables["log_files"], tables.advertisers, store, run_date)
