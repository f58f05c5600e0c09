"""Test reruns, failures and recovery of the jobs that publish rankings."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.models import MODELS, TOP_CTR, TOP_PRODUCTS, union_rankings
from shelfrank.operators.ranking import rank
from shelfrank.plans.daily.export import export_sorted_view_counts
from shelfrank.plans.daily.incremental import IncrementalRunner
from shelfrank.plans.daily.run import INPUT_TABLES, DailyRun, read_inputs
from shelfrank.plans.daily.separate_tasks import filter_task, publish_task, rank_task
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.store import RankingStore
from shelfrank.sources.tables import Tables
from tests.sample_data import to_arrow_table, read_rows
from tests.support import assert_same_rows, collect_sorted, session_with, table

DAY = DEFAULT_RUN_DATE


class FailingCtrStore(RankingStore):
    def table(self, model):
        if model is TOP_CTR:
            raise ConnectionError
        return super().table(model)


@pytest.fixture(scope="module")
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def store(spark, tmp_path) -> RankingStore:
    return RankingStore(spark, str(tmp_path / "out"))


def published(store: RankingStore, dates: list[date] | None = None) -> list[tuple]:
    return collect_sorted(union_rankings(lambda model: store.table(model).read(dates)))


def list_snapshot_files(store: RankingStore) -> set[Path]:
    return set(Path(store.path).glob("snapshots/*/run_date=2024-12-20/*.csv"))


def test_failed_run_resumes_and_rerun_is_idempotent(spark, tables, store):
    with pytest.raises(ConnectionError):
        DailyRun(tables, FailingCtrStore(spark, store.path), DAY).run()
    assert {row[0] for row in published(store)} == {
        TOP_PRODUCTS.name
    } and not store.completed_runs()
    initial_files = list_snapshot_files(store)
    assert len({file.parent for file in initial_files}) == 4

    DailyRun(tables, store, DAY).run(resume=True)
    expected = collect_sorted(
        union_rankings(
            lambda model: rank(model, tables[model.log], tables.advertisers, DAY)
        )
    )
    assert (
        published(store) == expected
        and list_snapshot_files(store) == initial_files
        and store.completed_runs() == {DAY}
    )

    DailyRun(tables, store, DAY).run()
    assert (
        published(store) == expected and not list_snapshot_files(store) & initial_files
    )


def test_snapshot_preserves_all_filtered_rows_and_columns(tables, store):
    filtered_df = DailyRun(tables, store, DAY).filter(TOP_CTR)
    assert collect_sorted(store.filtered(TOP_CTR).read(DAY)) == collect_sorted(
        filtered_df
    )


# The malformed logs are synthetic test data.
@pytest.mark.parametrize(
    ("ads", "complaint"),
    [
        (
            "advertiser_id,product_id,type,date\nA,p,click,2024-12-01\ninactive,p,hover,2024-11-31\n",
            "Malformed date",
        ),
        ("advertiser_id,product_id,type,date\n,,,soon\n", "Malformed date"),
        ("advertiser_id,product_id,date\nA,p,2024-12-01\n", "Missing required columns"),
    ],
)
def test_malformed_log_fails_run_without_publishing(
    spark, store, tmp_path, ads, complaint
):
    csv_by_table = {
        "ads_views": ads,
        "product_views": "advertiser_id,product_id,date\nA,p,2024-12-01\n",
        "advertiser_ids": "advertiser_id\nA\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        DailyRun(
            read_inputs(
                spark, {name: f"{tmp_path}/{name}.csv" for name in csv_by_table}
            ),
            store,
            DAY,
        ).run()
    assert not any(store.table(model).dates() for model in MODELS)


def test_incremental_runs_match_full_run_without_rereading_files(
    spark, odd_dir, tables, store, tmp_path
):
    pq.write_table(
        pq.read_table(f"{odd_dir}/advertiser_ids.parquet"),
        tmp_path / "advertiser_ids.parquet",
    )
    # Rows are in random order, so every batch includes null or old arrival timestamps.
    for batch_index, day in enumerate((DAY - timedelta(9), DAY - timedelta(1), DAY)):
        for log in ("ads_views", "product_views"):
            (tmp_path / log).mkdir(exist_ok=True)
            # Corrupt the already processed files so that rereading one would fail.
            for processed_file in (tmp_path / log).iterdir():
                processed_file.write_text("damaged")
            pq.write_table(
                to_arrow_table(log, read_rows(odd_dir, log)[batch_index::3]),
                tmp_path / log / f"{day}.parquet",
            )
        IncrementalRunner(store).run(Tables(spark, tmp_path), day)
    IncrementalRunner(store).run(Tables(spark, tmp_path), DAY)
    expected = union_rankings(
        lambda model: rank(model, tables[model.log], tables.advertisers, DAY)
    )
    assert_same_rows(published(store, [DAY]), collect_sorted(expected))
    with pytest.raises(ValueError, match="cannot go back"):
        IncrementalRunner(store).run(tables, DAY - timedelta(1))


def test_task_fails_before_writing_on_missing_snapshot_or_column(tables, store):
    with pytest.raises(FileNotFoundError):
        rank_task(TOP_PRODUCTS, store, DAY)
    filter_task(tables, store, DAY)
    rank_task(TOP_PRODUCTS, store, DAY)
    store.filtered(TOP_CTR).write(tables.ads.drop("type"), DAY)
    with pytest.raises(ValueError, match="Missing required columns"):
        rank_task(TOP_CTR, store, DAY)
    with pytest.raises(FileNotFoundError):
        publish_task(store, DAY)
    assert published(store) == [] and not store.completed_runs()


def test_malformed_date_in_excluded_row_fails_run_with_log_snapshots_disabled(
    spark, tables, store, tmp_path
):
    # The invalid date is synthetic test data.
    ads = {
        "advertiser_id": ["A"],
        "product_id": ["p"],
        "type": ["hover"],
        "date": ["2024-11-31"],
    }
    pq.write_table(pa.table(ads), tmp_path / "ads.parquet")
    input_paths = {name: tables.locate(name) for name in INPUT_TABLES} | {
        "ads_views": f"{tmp_path}/ads.parquet"
    }
    with pytest.raises(Exception, match="Malformed date"):
        DailyRun(read_inputs(spark, input_paths), store, DAY).run(snapshot_logs=False)
    assert published(store) == []


def test_export_is_globally_sorted_across_part_files(spark, odd_dir, tmp_path):
    (tmp_path / "view_counts").mkdir()
    (tmp_path / "view_counts" / "stale.csv").write_text("line_no\n0\n")
    export_sorted_view_counts(
        session_with(spark, {"spark.sql.adaptive.enabled": "false"}),
        odd_dir,
        output_dir=tmp_path,
    )
    files, rows = sorted((tmp_path / "view_counts").glob("*.csv")), []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    assert len(files) > 1 and [int(row["line_no"]) for row in rows] == list(
        range(1, len(rows) + 1)
    )
    assert rows == sorted(
        rows,
        key=lambda row: (row["advertiser_id"], -int(row["views"]), row["product_id"]),
    )
