"""Test that streaming results are unaffected by arrival order, restarts and replayed batches."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.streaming.click_bursts import ClickBursts
from shelfrank.streaming.daily_close import DailyClose
from shelfrank.streaming.filtering import FilteredAds
from shelfrank.streaming.rankings import LatestRankings, LiveTopCtr, LiveTopProducts
from shelfrank.streaming.request_load import RequestLoad
from tests.sample_data import to_arrow_table
from tests.support import (
    final_plan,
    collect_sorted,
    list_scratch_folders,
    session_with,
    table,
)

DAY = date(2024, 12, 10)

JOBS = {
    "stream_top_products": lambda spark, folder, active_df: LiveTopProducts(
        spark, folder, active_df, DEFAULT_RUN_DATE
    ),
    "stream_top_ctr": lambda spark, folder, active_df: LiveTopCtr(
        spark, folder, active_df, DEFAULT_RUN_DATE
    ),
    "stream_daily_close": DailyClose,
    "stream_latest_rankings": lambda spark, folder, _: LatestRankings(spark, folder),
    "stream_click_bursts": lambda spark, folder, _: ClickBursts(spark, folder),
    "stream_request_load": lambda spark, folder, _: RequestLoad(spark, folder),
}


def deliver_and_process(job, **rows_by_source: list[tuple]) -> None:
    """Write one Parquet file per source to the job's inbox and run the job to completion."""
    inbox = Path(job.output_dir) / "inbox"
    for name in job.sources:
        (inbox / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows_by_source.get(name, [])),
            inbox / name / f"{len(list((inbox / name).iterdir()))}.parquet",
        )
    job.start_on_folders(str(inbox)).awaitTermination()


def crash_before_checkpoint(job):
    """Patch the job to fail after writing a batch to its tables but before committing the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.apply = apply_and_fail
    return job


@pytest.fixture
def only_a(spark):
    return table(spark, "advertiser_ids", [("A",)])


def test_filtered_stream_output_supports_partition_pruning_by_event_date(
    spark, only_a, tmp_path
):
    job = FilteredAds(spark, str(tmp_path), only_a)
    for _ in range(2):
        deliver_and_process(
            job,
            ads_views=[
                ("A", None, "hover", DAY),
                ("A", "p", "click", DAY + timedelta(1)),
                ("X", "p", "click", DAY),
            ],
        )
    single_day_df = job.result().filter(f"date = '{DAY}'")
    assert collect_sorted(single_day_df) == [("A", None, "hover", DAY, None)] * 2
    assert "PartitionFilters: [isnotnull(date" in final_plan(single_day_df)


def test_product_without_new_events_enters_ranking_when_another_drops_out(
    spark, only_a, tmp_path
):
    job = LiveTopCtr(spark, str(tmp_path), only_a)
    products = [f"p{i:02d}" for i in range(21)]
    deliver_and_process(
        job,
        ads_views=[
            ("A", product, event_type, DAY)
            for product in products
            for event_type in ("click", "impression")
        ],
    )
    assert [row[1] for row in collect_sorted(job.result())] == products[:20]
    deliver_and_process(job, ads_views=[("A", "p00", "impression", DAY)])
    assert [row[1] for row in collect_sorted(job.result())] == products[1:]


def test_multi_file_input_is_streamed_in_place_and_written_as_one_file_per_day(
    spark, only_a, tmp_path
):
    rows = [("A", str(i), "click", DAY + timedelta(i % 2)) for i in range(100)]
    table(spark, "ads_views", rows).repartition(8).write.parquet(
        f"{tmp_path}/data/ads_views"
    )
    job = FilteredAds(spark, f"{tmp_path}/out", only_a)
    assert job.run_on(Tables(spark, tmp_path / "data")).count() == 100
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2


def test_date_partitioned_history_is_streamed_in_place(spark, tmp_path):
    rows = [("A", "old", 1, DAY), ("A", "new", 2, DAY + timedelta(1))]
    table(spark, "top_products", rows).write.partitionBy("date").parquet(
        f"{tmp_path}/top_products"
    )
    assert (
        collect_sorted(
            LatestRankings(spark, f"{tmp_path}/out").run_on(Tables(spark, tmp_path))
        )
        == rows[1:]
    )


def test_batch_reranks_only_affected_advertiser_and_rewrites_only_its_partition(
    spark, tmp_path
):
    advertisers = [f"advertiser{i}" for i in range(40)]
    job = LiveTopCtr(
        spark,
        str(tmp_path),
        table(spark, "advertiser_ids", [(advertiser,) for advertiser in advertisers]),
    )
    deliver_and_process(
        job,
        ads_views=[
            (advertiser, "p", event_type, DAY)
            for advertiser in advertisers
            for event_type in ("click", "impression")
        ],
    )
    files_before = set(job.result().inputFiles())
    reranked_rows = []
    original_merge = job.ranking.merge
    job.ranking.merge = lambda df, combine: (
        reranked_rows.extend(collect_sorted(df)),
        original_merge(df, combine),
    )
    deliver_and_process(job, ads_views=[(advertisers[0], "p", "impression", DAY)])
    assert [row[0] for row in reranked_rows] == advertisers[:1] and len(
        files_before - set(job.result().inputFiles())
    ) == 1
    assert [row[4] for row in collect_sorted(job.result())] == [0.5] + [1.0] * 39


def test_late_click_merges_two_short_sessions_into_one_burst_across_midnight(
    spark, tmp_path
):
    job = ClickBursts(spark, str(tmp_path))
    timestamps = [
        datetime.combine(DAY, time(23, 52, 30)) + timedelta(minutes=minutes)
        for minutes in range(15)
    ]
    clicks = [("A", "p", "click", DAY, timestamp) for timestamp in timestamps]
    deliver_and_process(job, ads_views=clicks[:9] + clicks[10:])
    assert collect_sorted(job.result()) == []
    deliver_and_process(job, ads_views=[clicks[9]])
    assert collect_sorted(job.result()) == [
        ("A", "p", timestamps[0], timestamps[-1], 15)
    ]


def test_late_rows_are_written_to_side_table_exactly_once(spark, only_a, tmp_path):
    cutoff = datetime.combine(DAY + timedelta(1), time(23))
    late_click = ("A", "p", "click", DAY, cutoff + timedelta(microseconds=1))
    with pytest.raises(StreamingQueryException):
        deliver_and_process(
            crash_before_checkpoint(DailyClose(spark, str(tmp_path), only_a)),
            ads_views=[("A", "p", "click", DAY, cutoff), late_click],
        )
    job = DailyClose(spark, str(tmp_path), only_a)
    deliver_and_process(
        job, product_views=[("A", None, DAY, None), ("X", "p", DAY, None)]
    )
    assert collect_sorted(job.result()) == [("A", DAY, 0, 0, 1, 2)]
    assert collect_sorted(job.late_rows()) == [
        ("ads_views", *late_click),
        ("product_views", "A", None, None, DAY, None),
    ]


def test_long_running_job_updates_table_and_drops_old_versions(spark, tmp_path):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"})
    folders_before = list_scratch_folders(spark)
    job = LatestRankings(session, str(tmp_path))
    inbox = tmp_path / "inbox" / "top_products"
    inbox.mkdir(parents=True)
    query = job.start_on_folders(str(inbox.parent), every="100 milliseconds")
    try:
        for i in range(4):
            row = ("A", f"p{i}", 1, DAY + timedelta(i))
            pq.write_table(to_arrow_table("top_products", [row]), tmp_path / "upload")
            (tmp_path / "upload").rename(inbox / f"{i}.parquet")
            # Wait twice: the first call can return based on a listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(LatestRankings(spark, str(tmp_path)).result()) == [
                row
            ]
    finally:
        query.stop()
    assert (
        len(list(tmp_path.glob("current_top_products/rows-*"))) == 2
        and list_scratch_folders(spark) <= folders_before
    )
