"""Test that maintenance jobs are idempotent, avoid data loss and leave unrelated data unchanged."""

from datetime import date, datetime, timedelta

import pytest

from shelfrank.models import TOP_CTR, TOP_PRODUCTS
from shelfrank.plans.maintenance.archive import archive_expired_rows
from shelfrank.plans.maintenance.corrections import (
    repair_history,
    deduplicate_and_trim_rankings,
    restate_rankings,
)
from shelfrank.plans.maintenance.erasure import DATE_COLUMN_BY_TABLE, ErasureJob
from shelfrank.plans.maintenance.running_totals import RunningTotals
from shelfrank.plans.maintenance.serving_table import ServingTable
from shelfrank.plans.serving.reads import recent_winners, recommendations
from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.settings import DEFAULT_RUN_DATE, run_dates
from shelfrank.sources import arrival_log
from shelfrank.sources.arrival_log import ArrivalLog
from shelfrank.sources.history_table import HistoryTable
from shelfrank.sources.tables import Tables, read_table
from tests.support import sort_rows, physical_plan, collect_sorted, session_with, table

DAY = DEFAULT_RUN_DATE


@pytest.fixture(scope="module")
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def history_at(spark, tmp_path):
    return lambda name, model=TOP_PRODUCTS: HistoryTable(
        spark, str(tmp_path / name), model.schema
    )


def test_running_totals_count_duplicate_rows_but_skip_duplicate_batches(
    spark, tmp_path
):
    ads = table(
        spark,
        "ads_views",
        [("A", "p", "click", DAY), ("A", "p", "hover", DAY), ("A", None, "click", DAY)],
    )
    batches = {
        "first": [("A", "p", date(2036, 2, 7))] * 2,
        "second": [("A", "q", DAY), ("A", "q", None)],
    }
    for batch_id in ("first", "second", "first"):
        RunningTotals(spark, str(tmp_path)).merge(
            batch_id, ads, table(spark, "product_views", batches[batch_id])
        )
    assert collect_sorted(RunningTotals(spark, str(tmp_path)).read()) == [
        ("A", "p", 2, 0, 2, date(2036, 2, 7)),
        ("A", "q", 1, 0, 0, DAY),
    ]


def test_small_batch_rewrites_only_affected_totals_partition(spark, tables, tmp_path):
    RunningTotals(spark, str(tmp_path), parts=5).merge(
        "history", tables.ads, tables.views
    )
    totals = RunningTotals(spark, str(tmp_path))
    rows_before = set(collect_sorted(totals.read()))
    files_before = set(totals.read().inputFiles())
    totals.merge(
        "small",
        table(spark, "ads_views", []),
        table(spark, "product_views", [("big", "p01", DAY)]),
    )
    assert (
        len(files_before) == 5
        and len(files_before & set(totals.read().inputFiles())) == 4
    )
    assert [row[:2] for row in rows_before ^ set(collect_sorted(totals.read()))] == [
        ("big", "p01")
    ] * 2


def test_replace_lists_upserts_rankings_unless_stored_ones_are_newer(spark, tmp_path):
    serving_table = ServingTable(spark, str(tmp_path), TOP_PRODUCTS)
    ages = {"older": 1, "same": 0, "newer": -1, "unranked": 5}
    serving_table.follow(
        table(
            spark,
            "top_products",
            [
                (advertiser, "stored", 1, DAY - timedelta(age))
                for advertiser, age in ages.items()
            ],
        )
    )
    ranking = table(
        spark,
        "top_products",
        [
            (advertiser, "offered", 1, DAY)
            for advertiser in ("older", "same", "newer", "added")
        ],
    )
    for _ in range(2):
        serving_table.replace_lists(ranking)
        assert [row[:2] for row in collect_sorted(serving_table.read())] == [
            ("added", "offered"),
            ("newer", "stored"),
            ("older", "offered"),
            ("same", "offered"),
            ("unranked", "stored"),
        ]


def test_restatement_changes_only_reported_rows_and_is_idempotent(tables, history_at):
    history = history_at("history")
    dates = run_dates(DAY - timedelta(3), DAY)
    history.start_from(tables["top_products"])
    changes = collect_sorted(
        restate_rankings(history, tables.views, tables.advertisers, dates)
    )
    changed_keys = {change[:3] for change in changes}
    assert {change[3] for change in changes} == {"insert", "update", "delete"}
    assert all(
        advertiser != "inactive" and day in dates for advertiser, _, day in changed_keys
    )

    unchanged_rows = [
        row
        for row in collect_sorted(tables["top_products"])
        if (row[0], row[1], row[3]) not in changed_keys
    ]
    corrected_rows = [
        (advertiser, product, new_views, day)
        for advertiser, product, day, _, _, new_views in changes
        if new_views is not None
    ]
    assert collect_sorted(history.read()) == sort_rows(unchanged_rows + corrected_rows)
    assert restate_rankings(history, tables.views, tables.advertisers, dates).isEmpty()


def test_in_place_repair_splits_input_into_repaired_and_removed_rows(
    tables, history_at
):
    repaired = history_at("repaired", TOP_CTR)
    removed = history_at("removed", TOP_CTR)
    repaired.start_from(tables["top_ctr_products"])
    for _ in range(2):
        repair_history(repaired.read(), repaired, removed)
        repaired_rows = collect_sorted(repaired.read())
        assert sort_rows(
            repaired_rows + collect_sorted(removed.read())
        ) == collect_sorted(tables["top_ctr_products"])
        assert repaired_rows == collect_sorted(
            deduplicate_and_trim_rankings(tables["top_ctr_products"])
        )


def test_archiving_preserves_query_results_is_idempotent_and_works_in_place(
    spark, tables, history_at
):
    history = tables["top_products"]
    live = history_at("live")
    archive = history_at("archive")
    for _ in range(2):
        archive_expired_rows(history, live, archive)
    assert sort_rows(
        collect_sorted(live.read()) + collect_sorted(archive.read())
    ) == collect_sorted(history)
    for query in (recommendations, recent_winners):
        assert collect_sorted(query(TOP_PRODUCTS, live.read())) == collect_sorted(
            query(TOP_PRODUCTS, history)
        )

    next_month_row = ("big", "p01", 1, DAY + timedelta(30))
    live.append(table(spark, "top_products", [next_month_row]))
    archive_expired_rows(live.read(), live, archive)
    assert collect_sorted(live.read().filter("advertiser_id = 'big'")) == [
        next_month_row
    ]
    assert sort_rows(
        collect_sorted(live.read()) + collect_sorted(archive.read())
    ) == sort_rows([*collect_sorted(history), next_month_row])


def test_compaction_preserves_rows_skips_compact_partitions_and_fails_on_data_loss(
    spark, tmp_path
):
    class LossyArrivalLog(ArrivalLog):
        def _write_parts(self, df):
            return super()._write_parts(df.filter("product_id != '0'"))

    log = ArrivalLog(spark, str(tmp_path), TABLE_SCHEMAS["product_views"])
    fragmented_day = datetime(2024, 12, 1)
    single_file_day = datetime.max
    batch = [("A", str(i), DAY, fragmented_day) for i in range(50)] + [
        ("A", "p", None, None)
    ]
    for batch_id in "aabcdef":
        log.append(
            batch_id,
            table(
                spark,
                "product_views",
                batch + [("A", "p", DAY, single_file_day)] * (batch_id == "a"),
            ),
        )
    rows_before = collect_sorted(log.read())
    already_compact_files = log.read_days(["9999-12-31"]).inputFiles()
    target_bytes = 3 * max(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        LossyArrivalLog.open(spark, str(tmp_path)).compact(target_bytes)

    assert (
        log.compact(target_bytes) == ["2024-12-01", "unknown"]
        and log.compact(target_bytes) == []
    )
    assert (
        len(rows_before) == 6 * 51 + 1
        and collect_sorted(
            read_table(spark, str(tmp_path), TABLE_SCHEMAS["product_views"])
        )
        == rows_before
    )
    assert len(log.read_days(["2024-12-01"]).inputFiles()) == 2
    assert log.read_days(["9999-12-31"]).inputFiles() == already_compact_files


def test_large_batches_are_appended_and_compacted_without_shuffle(spark, tmp_path):
    partition_counts = []

    class SpyArrivalLog(ArrivalLog):
        def _write_parts(self, df):
            assert "Exchange" not in physical_plan(df)
            partition_counts.append(df.rdd.getNumPartitions())
            return super()._write_parts(df)

    rows = [("A", str(i % 7), DAY, datetime(2024, 12, 1 + i % 3)) for i in range(300)]
    table(spark, "product_views", rows).coalesce(2).write.parquet(
        f"{tmp_path}/delivery"
    )
    small_split_session = session_with(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    log = SpyArrivalLog(
        small_split_session, f"{tmp_path}/log", TABLE_SCHEMAS["product_views"]
    )
    for batch_id in "ab":
        log.append(batch_id, small_split_session.read.parquet(f"{tmp_path}/delivery"))

    assert log.compact() == ["2024-12-01", "2024-12-02", "2024-12-03"]
    assert (
        collect_sorted(log.read()) == sort_rows(rows * 2)
        and len(log.read().inputFiles()) == partition_counts[-1] == 3
    )


def test_multi_job_compaction_splits_large_file_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrival_log, "FILES_PER_JOB", 2)
    log = ArrivalLog(spark, f"{tmp_path}/100% of views", TABLE_SCHEMAS["product_views"])
    received_at = datetime(2024, 12, 1, 12)
    batches = [
        [("A", str(i), DAY, received_at) for i in range(count)]
        for count in (1, 2, 5000)
    ]
    for batch_id, rows in enumerate(batches):
        log.append(str(batch_id), table(spark, "product_views", rows))
    target_bytes = (
        max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) // 3 + 1
    )

    assert (
        log.compact(target_bytes) == ["2024-12-01"] and log.compact(target_bytes) == []
    )
    assert collect_sorted(log.read()) == sort_rows(
        row for rows in batches for row in rows
    )
    assert len(log.read().inputFiles()) == 4


def test_erasure_resumes_after_failure_during_overwrite(spark, tables, tmp_path):
    class FailingErasureJob(ErasureJob):
        def _write(self, df, folder):
            should_fail = folder == "tables/ads_views" and self._is_complete(folder)
            super()._write(
                df.filter("raise_error('stopped') IS NULL") if should_fail else df,
                folder,
            )

    with pytest.raises(Exception, match="stopped"):
        FailingErasureJob(spark, str(tmp_path)).run(tables)
    ErasureJob(spark, str(tmp_path)).run(tables)
    for table_name in DATE_COLUMN_BY_TABLE:
        remaining_rows, exported_rows = (
            collect_sorted(spark.read.parquet(f"{tmp_path}/{subdir}/{table_name}"))
            for subdir in ("tables", "export")
        )
        assert (
            exported_rows
            == collect_sorted(tables[table_name].filter("advertiser_id = 'inactive'"))
            != []
        )
        assert sort_rows(remaining_rows + exported_rows) == collect_sorted(
            tables[table_name]
        )
