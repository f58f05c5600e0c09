"""End-to-end CLI tests, from CSV logs to JSON output."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfrank.cli import build_parser
from shelfrank.plans.maintenance.running_totals import RunningTotals
from shelfrank.plans.uploads.ingest import LogWarehouse
from shelfrank.sources.database import Database
from tests.sample_data import to_arrow_table
from tests.support import collect_sorted

LOGS = {
    "advertiser_ids": "advertiser_id\nA\nB\n",
    "product_views": "date,advertiser_id,product_id\n2024-11-28,A,007\n2024-11-29 08:00:00,A,007\n2024-11-29,B,p\n",
    "ads_views": "advertiser_id,product_id,type,date\nA,p,click,2024-11-29\n"
    + "A,p,impression,2024-11-29\n" * 4,
}


@pytest.fixture
def shelfrank(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the CSV log directory and returns captured stdout."""
    for name, text in LOGS.items():
        (tmp_path / f"{name}.csv").write_text(text)

    def run(command: str) -> str:
        options = build_parser().parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command.split()]
        )
        options.command(spark, options)
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_daily_run_publishes_queryable_rankings(shelfrank, in_database):
    store_args = "--output-dir @/out" + (
        f" --jdbc-url {Database.embedded().url}" if in_database else ""
    )
    input_args = " ".join(f"--{name.replace('_', '-')} @/{name}.csv" for name in LOGS)
    shelfrank(f"daily --run-date 2024-11-29 {input_args} {store_args}")

    def run_query(command: str) -> dict:
        return json.loads(shelfrank(f"{command} {store_args}"))

    assert run_query("recommendations A TopCTR") == {
        "recommendations": [{"product_id": "p", "ctr": 0.25}]
    }
    assert run_query("recommendations Z TopProducts") == {"recommendations": []}
    assert run_query("history B") == {
        "history": {
            "top_products": [{"product_id": "p", "views": 1, "date": "2024-11-29"}],
            "top_ctr": [],
        }
    }
    assert run_query("stats") == {"advertiser_count": 1}


def test_daily_job_runs_as_four_separate_tasks(shelfrank, odd_dir):
    input_args = " ".join(
        f"--{name.replace('_', '-')} {odd_dir}/{name}.parquet" for name in LOGS
    )
    for task in (
        f"filter-task {input_args}",
        "rank-task TopProducts",
        "rank-task TopCTR",
        "publish-task",
        "publish-task",
    ):
        shelfrank(f"{task} --run-date 2024-12-20 --output-dir @/out")
    assert (
        len(
            json.loads(shelfrank("recommendations big TopCTR --output-dir @/out"))[
                "recommendations"
            ]
        )
        == 20
    )


def test_compacts_log_and_lists_unused_folders(shelfrank, tmp_path):
    pq.write_table(
        to_arrow_table("product_views", [("A", "p")]), tmp_path / "rows.parquet"
    )
    for batch_id in ("first", "second"):
        shelfrank(
            f"append-log --delivery {batch_id} --rows @/rows.parquet --output-dir @/log"
        )
    assert shelfrank("compact-log --output-dir @/log").split() == ["unknown"]
    assert len(shelfrank("unused-folders --table @/log").split()) == 2


def test_nonexistent_output_dir_raises(shelfrank):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        shelfrank("stats --output-dir @/typo")


def test_named_query_applies_options_and_saves_result(spark, shelfrank, tmp_path):
    shelfrank("query view_counts @ --run-date 2024-11-28 --save @/counts")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/counts")) == [("A", "007", 1)]


def test_ingests_uploads_and_merges_totals(spark, shelfrank, tmp_path):
    shelfrank("ingest --uploads @ --output-dir @/logs")
    assert LogWarehouse(spark, f"{tmp_path}/logs").ledger().count() == len(LOGS)
    input_args = "--ads-views @/logs/ads_views --product-views @/logs/product_views"
    shelfrank(f"merge-totals --batch first {input_args} --output-dir @/totals")
    totals = RunningTotals(spark, f"{tmp_path}/totals").read().drop("last_date")
    assert collect_sorted(totals) == [
        ("A", "007", 2, 0, 0),
        ("A", "p", 0, 4, 1),
        ("B", "p", 1, 0, 0),
    ]


def test_stream_processes_available_input_files(spark, shelfrank, tmp_path):
    (tmp_path / "inbox" / "ads_views").mkdir(parents=True)
    rows = [(advertiser, "p", "click", date(2024, 12, 1)) for advertiser in "AX"]
    pq.write_table(
        to_arrow_table("ads_views", rows),
        tmp_path / "inbox" / "ads_views" / "first.parquet",
    )
    shelfrank(
        "stream filtered-ads --inbox @/inbox --advertiser-ids @/advertiser_ids.csv --output-dir @/live"
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/live/filtered_ads_views").select(
            "advertiser_id"
        )
    ) == [("A",)]


@pytest.mark.parametrize(
    ("command", "status"),
    [
        ("--help", 0),
        ("query --help", 0),
        ("--conf key stats --output-dir x", 2),
        ("recommendations A topctr --output-dir x", 2),
    ],
)
def test_exit_codes_for_help_and_invalid_arguments(command, status):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(command.split())
    assert exc_info.value.code == status
