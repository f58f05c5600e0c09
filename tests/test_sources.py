"""Tests for sources and sinks: round trips, reruns and interrupted loads."""

import random
from contextlib import ExitStack
from datetime import date, datetime
from pathlib import Path
from threading import Barrier, Timer
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfrank.models import TOP_PRODUCTS
from shelfrank.schemas import COUNT, TABLE_SCHEMAS, TEXT, make_schema
from shelfrank.session import map_concurrently
from shelfrank.sources.csv_files import read_csv, read_written_csv, write_csv
from shelfrank.sources.csv_records import read_records
from shelfrank.sources.database import Database, DatabaseTable
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables, read_table
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import (
    materialize,
    get_shared_folder,
    temporary_scratch,
)
from tests.sample_data import EDGE_CASE_IDS, to_csv_text
from tests.support import (
    sort_rows,
    collect_sorted,
    list_scratch_folders,
    session_with,
    table,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 12, day) for day in (9, 10, 11))
KEY_VALUE_SCHEMA = make_schema(key=TEXT, value=COUNT)


@pytest.mark.parametrize("read", [read_csv, read_written_csv])
def test_csv_round_trip_preserves_values(spark, tmp_path, read):
    rows = [
        (text, text, MONDAY, datetime(2024, 12, 9, 1, 2, 3, 456789))
        for text in [*EDGE_CASE_IDS, "\r", None]
    ]
    write_csv(table(spark, "product_views", [*rows, ()]), str(tmp_path))
    assert collect_sorted(
        read(spark, str(tmp_path), TABLE_SCHEMAS["product_views"])
    ) == sort_rows([*rows, (None,) * 4])


def test_csv_resolves_columns_by_name_and_keeps_ids_as_strings(spark, tmp_path):
    file = tmp_path / "product_views.csv"
    file.write_text(
        "\ufeffdate,placement,product_id,advertiser_id\r\n2024-12-09 08:00:00,top,007,NA\r\n,,,A\r\n",
        "utf-8",
    )
    views_df = read_table(spark, str(file), TABLE_SCHEMAS["product_views"])
    assert views_df.columns == ["date", "placement", "product_id", "advertiser_id"]
    assert collect_sorted(views_df) == [
        (None, None, None, "A"),
        (MONDAY, "top", "007", "NA"),
    ]


def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    fields = [
        *EDGE_CASE_IDS[1:],
        '"\n"',
        ',"\n\n,",\n',
        '""\n""',
        "longer than a split\n" * 150,
    ]
    rows = [(str(i), rng.choice(fields), rng.choice(fields)) for i in range(150)]
    header = "\n" + to_csv_text([("n", "advertiser_id", "product_id")])
    (tmp_path / "log.csv").write_text(
        header + 'stray,27" screen,p\n\n' + to_csv_text(rows), "utf-8", newline=""
    )
    small_split_session = session_with(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    )
    views_df = read_table(
        small_split_session, f"{tmp_path}/log.csv", TABLE_SCHEMAS["product_views"]
    )
    # Corrupt the file on purpose: it has already been parsed and must not be read again.
    (tmp_path / "log.csv").write_text("damaged")
    assert (
        collect_sorted(views_df) == sort_rows([*rows, ("stray", '27" screen', "p")])
        and len(views_df.inputFiles()) > 10
    )


def test_read_csv_materializes_rows_only_once(spark, tmp_path):
    rows = [(str(i), "p" if i % 500 else "two\nlines") for i in range(5000)]
    (tmp_path / "log.csv").write_text(
        to_csv_text([("advertiser_id", "product_id"), *rows]), newline=""
    )
    folders_before = list_scratch_folders(spark)
    assert collect_sorted(
        read_csv(spark, f"{tmp_path}/log.csv", TABLE_SCHEMAS["product_views"])
    ) == sort_rows(rows)
    scratch_dfs = [
        spark.read.parquet(f"{get_shared_folder(spark)}/{name}")
        for name in list_scratch_folders(spark) - folders_before
    ]
    assert len(rows) <= sum(df.count() for df in scratch_dfs) < 1.1 * len(rows)


def test_csv_records_stay_intact_when_split_size_changes_between_jobs(spark, tmp_path):
    records = ["id", *(f'"{i}\nmore"' if i % 3 else str(i) for i in range(600))]
    (tmp_path / "log.csv").write_text("\n".join(records))
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    records_df = read_records(session.read.text(str(tmp_path), lineSep="\n"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1100")
    assert [row.record for row in records_df.orderBy("line").collect()] == records


def test_gzipped_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, text, MONDAY, None) for text in [*EDGE_CASE_IDS, "\r", None]]
    write_csv(
        table(spark, "product_views", rows),
        f"{tmp_path}/product_views.csv.gz",
        compression="gzip",
    )
    assert {file.suffix for file in tmp_path.glob("*/part-*")} == {".gz"}
    assert collect_sorted(Tables(spark, tmp_path).views) == sort_rows(rows)


def test_csv_with_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "log.csv").write_text('advertiser_id,product_id\nA,"p\nB,q\n')
    with pytest.raises(Exception, match="never closed"):
        read_table(spark, f"{tmp_path}/log.csv", TABLE_SCHEMAS["product_views"])


def test_csv_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("advertiser_id,product_id\nA,p\n")
    (tmp_path / "b.csv").write_text("product_id,advertiser_id\np,A\n")
    with pytest.raises(Exception, match="different headers"):
        read_table(spark, f"{tmp_path}/*.csv", TABLE_SCHEMAS["product_views"]).collect()


def test_reads_catalog_table_and_raises_for_missing_table(spark, tmp_path):
    spark.range(7, 8).toDF("advertiser_id").createOrReplaceTempView(
        "numeric_advertisers"
    )
    assert collect_sorted(
        read_table(spark, "table:numeric_advertisers", TABLE_SCHEMAS["advertiser_ids"])
    ) == [("7",)]
    with pytest.raises(FileNotFoundError, match="ads_views"):
        Tables(spark, tmp_path).locate("ads_views")


def test_empty_rerun_clears_only_its_own_snapshot(spark, tmp_path):
    snapshots = RankingStore(spark, str(tmp_path)).filtered(TOP_PRODUCTS)
    for day, rows in [
        (MONDAY, [("A", "p", MONDAY)]),
        (TUESDAY, [("A", "p", MONDAY)]),
        (TUESDAY, []),
    ]:
        snapshots.write(table(spark, "product_views", rows), day)
    assert collect_sorted(snapshots.describe([MONDAY, TUESDAY])) == [
        ("2024-12-09", 1, MONDAY, MONDAY),
        ("2024-12-10", 0, None, None),
    ]
    assert snapshots.is_complete(TUESDAY) and not snapshots.is_complete(WEDNESDAY)


def test_large_single_partition_snapshot_is_read_by_multiple_tasks(spark, tmp_path):
    snapshots = RankingStore(spark, str(tmp_path)).filtered(TOP_PRODUCTS)
    views_df = spark.range(600_000, numPartitions=1).select(
        F.lit("two\nlines").alias("advertiser_id"), "id"
    )
    snapshots.write(views_df.withColumnRenamed("id", "product_id"), MONDAY)
    snapshot_df = snapshots.read(MONDAY)
    partition_sizes = [
        count
        for _, count in collect_sorted(
            snapshot_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 250_000
    assert collect_sorted(
        snapshot_df.groupBy("advertiser_id").agg(F.count_distinct("product_id"))
    ) == [("two\nlines", 600_000)]


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_insert_absent_keeps_existing_rows_and_deduplicates_new_keys(
    spark, tmp_path, in_database
):
    target = RankingStore(
        spark, str(tmp_path), Database.embedded() if in_database else None
    ).table(TOP_PRODUCTS)
    existing = [("A", "p1", 50, MONDAY), ("A", "p4", 1, TUESDAY)]
    target.insert_absent(table(spark, "top_products", existing), [MONDAY, TUESDAY])
    incoming = [
        ("A", "p1", 99, MONDAY),
        ("A", "p4", 6, MONDAY),
        ("A", "p4", 7, MONDAY),
        ("A", "p1 ", 50, MONDAY),
    ]
    target.insert_absent(table(spark, "top_products", incoming), [MONDAY])
    assert collect_sorted(target.read()) == sort_rows(existing + incoming[2:])
    assert collect_sorted(target.read([TUESDAY])) == existing[1:]


def test_database_load_is_atomic_and_tolerates_task_retries(spark):
    class FlakyTable(DatabaseTable):
        failures = [InterruptedError]

        def _write(self, df, table_name):
            super()._write(df, table_name)
            super()._write(df, table_name)
            if self.failures:
                raise self.failures.pop()

    target = FlakyTable(spark, Database.embedded(), "top_products", TOP_PRODUCTS.schema)
    rows = [("A", "p", 1, MONDAY), ("A", "p ", 1, MONDAY)]
    with pytest.raises(InterruptedError):
        target.insert_absent(table(spark, "top_products", rows), [MONDAY])
    assert collect_sorted(target.read()) == []
    target.insert_absent(table(spark, "top_products", rows), [MONDAY])
    assert collect_sorted(target.read()) == rows


def test_concurrent_loads_insert_each_key_once_and_database_rejects_duplicates(spark):
    staging_barrier = Barrier(2, timeout=120)

    class SynchronizedTable(DatabaseTable):
        def _write(self, df, table_name):
            super()._write(df, table_name)
            staging_barrier.wait()

    target = SynchronizedTable(
        spark, Database.embedded(), "top_products", TOP_PRODUCTS.schema
    )
    rows = [
        (advertiser, product, 1, MONDAY)
        for advertiser in ("A", "A ")
        for product in EDGE_CASE_IDS
    ]
    batch_dfs = [
        table(spark, "top_products", batch) for batch in (rows[:30], rows[10:])
    ]
    map_concurrently(spark, lambda df: target.insert_absent(df, [MONDAY]), batch_dfs)
    assert collect_sorted(target.read()) == sort_rows(rows)
    with pytest.raises(Exception, match="duplicate key"):
        table(spark, "top_products", rows[:1]).write.jdbc(
            target.database.url, "top_products", "append"
        )


def start_slow_load(target: DatabaseTable) -> None:
    """Insert one row and hold an exclusive table lock well past the database's lock wait timeout."""
    target._execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '0')"
    )
    stack = ExitStack()
    statement = stack.enter_context(target._transaction()).createStatement()
    statement.executeUpdate(f"LOCK TABLE {target.name} IN EXCLUSIVE MODE")
    statement.executeUpdate(
        f"INSERT INTO {target.name} VALUES ('A', 'p', 7, '{MONDAY}', DEFAULT)"
    )
    Timer(3, stack.close).start()


@pytest.mark.parametrize("locked", ["after staging", "before staging", "at the start"])
def test_load_waits_for_concurrent_load_past_lock_timeout(spark, locked):
    pending_phases = {locked}

    def maybe_lock_table(phase):
        if phase in pending_phases:
            pending_phases.clear()
            start_slow_load(target)

    class ContendedTable(DatabaseTable):
        def _write(self, df, table_name):
            maybe_lock_table("before staging")
            super()._write(df, table_name)
            maybe_lock_table("after staging")

    target = ContendedTable(
        spark, Database.embedded(), "top_products", TOP_PRODUCTS.schema
    )
    incoming_df = table(
        spark, "top_products", [("A", "p", 1, MONDAY), ("A", "q", 1, MONDAY)]
    )
    target.create()
    maybe_lock_table("at the start")
    target.insert_absent(incoming_df, [MONDAY])
    assert collect_sorted(target.read()) == [
        ("A", "p", 7, MONDAY),
        ("A", "q", 1, MONDAY),
    ]


def test_load_propagates_non_lock_errors(spark):
    target = DatabaseTable(
        spark, Database.embedded(), "top_products", TOP_PRODUCTS.schema
    )
    with pytest.raises(Exception, match="(?i)null"):
        target.insert_absent(
            table(spark, "top_products", [("A", None, 1, MONDAY)]), [MONDAY]
        )
    assert collect_sorted(target.read()) == []


def test_listing_dates_waits_for_concurrent_load_past_lock_timeout(spark):
    target = DatabaseTable(
        spark, Database.embedded(), "top_products", TOP_PRODUCTS.schema
    )
    target.create()
    start_slow_load(target)
    assert target.dates() == [MONDAY]


def test_completed_runs_ignores_checksum_files(spark, tmp_path):
    store = RankingStore(spark, str(tmp_path))
    store.record_completed([MONDAY])
    (tmp_path / "completed_runs" / f".{MONDAY}.crc").touch()
    assert store.completed_runs() == {MONDAY}


def test_database_repr_hides_connection_settings():
    # The URL and password are dummy values for this test.
    assert "made-up" not in repr(
        Database("jdbc:postgresql://made-up.invalid/ads", {"password": "made-up"})
    )


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_replace_dates_clears_empty_dates_and_preserves_unlisted_dates(
    spark, tmp_path, in_database
):
    history = RankingStore(
        spark, str(tmp_path), Database.embedded() if in_database else None
    ).table(TOP_PRODUCTS)
    days = [MONDAY, TUESDAY, WEDNESDAY]
    history.insert_absent(
        table(spark, "top_products", [("A", "old", 1, day) for day in days]), days
    )
    history.replace_dates(
        table(
            spark, "top_products", [("A", "new", 2, MONDAY), ("A", "new", 2, WEDNESDAY)]
        ),
        [MONDAY, TUESDAY],
    )
    assert collect_sorted(history.read()) == [
        ("A", "new", 2, MONDAY),
        ("A", "old", 1, WEDNESDAY),
    ]


def test_named_commit_is_idempotent_and_atomic(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    def make_df(value):
        return spark.range(1).select(
            F.lit("a").alias("key"), F.lit(value).alias("value")
        )

    open_table().commit(make_df(1), change="load 1/2")
    open_table().commit(make_df(2), change="load 1/2")
    with pytest.raises(Exception, match="stopped"):
        open_table().commit(make_df(F.raise_error("stopped")), change="load 2/2")
    assert collect_sorted(open_table().read()) == [("a", 1)]
    open_table().commit(open_table().read().unionByName(make_df(3)), change="load 2/2")
    assert collect_sorted(open_table().read()) == [("a", 1), ("a", 3)]


def test_commit_rewrites_only_listed_partitions_and_deletes_only_own_stale_folders(
    spark, tmp_path
):
    def make_df(keys: str, value: int):
        return spark.range(1).select(
            F.explode(F.lit(list(keys))).alias("key"), F.lit(value).alias("value")
        )

    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key")).commit(
        make_df("z", 0)
    )
    (previous_run_folder,) = tmp_path.glob("rows-*")
    target = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key"))
    target.commit(make_df("abc", 1))
    partition_c_files = target.read(["c"]).inputFiles()
    for value in (2, 3, 4):
        target.commit(make_df("a", value), parts=["a", "b"])
    assert (
        collect_sorted(target.read()) == [("a", 4), ("c", 1)]
        and target.read(["c"]).inputFiles() == partition_c_files
    )
    assert previous_run_folder.exists() and len(list(tmp_path.glob("rows-*"))) == 4
    assert len(list(tmp_path.glob("rows-*/part=a"))) == 2
    assert (
        str(previous_run_folder) in target.unused_folders()
        and len(target.unused_folders()) == 2
    )
    with pytest.raises(ValueError, match="does not replace"):
        target.commit(make_df("c", 5), parts=["a"])


def test_temporary_scratch_uses_shared_folder_and_cleans_up_on_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(materialize(spark.range(1), "outer"))
    with temporary_scratch(spark):
        inner_file = get_first_input_file(materialize(spark.range(1), "inner"))
        assert inner_file.exists() and inner_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
