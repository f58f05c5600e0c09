"""Test CSV log ingestion against Python's csv module as a reference. The malformed files are synthetic."""

import csv
import io
from collections import Counter
from datetime import date, datetime

import pytest

from shelfrank.plans.steps.ranking_steps import parse_dates
from shelfrank.plans.uploads.inbox import read_upload_folder
from shelfrank.plans.uploads.ingest import (
    FILES_SCHEMA,
    LogWarehouse,
    ingest_log_files,
    top_products_from_files,
)
from shelfrank.plans.uploads.parsing import RECORDS_PER_CHUNK, validate_log_files
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources import csv_records
from shelfrank.sources.snapshots import Snapshots
from tests.sample_data import read_rows, write_tables
from tests.support import assert_same_rows, collect_sorted

HEADER = "advertiser_id,product_id,date\n"


def parse_date(text: str | None) -> date | None:
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed = datetime.strptime(text or "", date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == text:
            return parsed.date()
    return None


def read_upload(dataset: str, content: str | None) -> tuple[tuple, list[dict]]:
    """Parse an upload with Python's csv module and return its validation result and records."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    header = lines[0] if lines else []
    records = [
        {name: value or None for name, value in zip(header, line)} for line in lines[1:]
    ]
    required_columns = {
        "advertiser_id",
        "product_id",
        "date",
        *(["type"] if dataset == "ads_views" else []),
    }
    missing_columns = ",".join(sorted(required_columns - set(header)))
    bad_date_count = sum(
        1 for record in records if record.get("date") and not parse_date(record["date"])
    )
    status = (
        "missing_columns" if missing_columns else "bad_date" if bad_date_count else "ok"
    )
    return (status, missing_columns, len(records), bad_date_count), records


def accepted_rows(folder: str) -> list[tuple]:
    rows = []
    for file_id, dataset, _, content in read_rows(folder, "log_files"):
        validation_result, records = read_upload(dataset, content)
        for record in records if validation_result[0] == "ok" else []:
            fields = [
                record.get(name) for name in ("advertiser_id", "product_id", "type")
            ]
            rows.append((file_id, dataset, *fields, parse_date(record.get("date"))))
    return rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_validation_matches_reference(spark, folder):
    uploads = read_rows(folder, "log_files")
    expected = [
        (file_id, *read_upload(dataset, content)[0])
        for file_id, dataset, _, content in uploads
    ]
    assert {row[1] for row in expected} == {"ok", "bad_date", "missing_columns"}
    assert_same_rows(collect_sorted(validate_log_files(spark, folder)), expected)


def test_ingested_rows_match_reference(spark, folder):
    assert_same_rows(
        collect_sorted(ingest_log_files(spark, folder)), accepted_rows(folder)
    )


def test_parse_dates_returns_raw_and_parsed_values(spark, odd_dir):
    expected = []
    for file_id, dataset, _, content in read_rows(odd_dir, "log_files"):
        for record_number, record in enumerate(
            read_upload(dataset, content)[1], start=1
        ):
            day = parse_date(record.get("date"))
            expected.append(
                (
                    file_id,
                    record_number,
                    record.get("date"),
                    day,
                    day and day.isoformat(),
                )
            )
    assert_same_rows(collect_sorted(parse_dates(spark, odd_dir)), expected)


def test_ranking_from_files_reports_rejected_files(spark, folder, tmp_path):
    active_ids = {row[0] for row in read_rows(folder, "advertiser_ids")} - {None}
    view_counts = Counter(
        (advertiser, product)
        for _, dataset, advertiser, product, _, day in accepted_rows(folder)
        if dataset == "product_views"
        and advertiser in active_ids
        and product
        and day
        and day <= DEFAULT_RUN_DATE
    )
    rank_by_advertiser, expected = Counter(), []
    for (advertiser, product), count in sorted(
        view_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        rank_by_advertiser[advertiser] += 1
        if rank_by_advertiser[advertiser] <= 20:
            expected.append((advertiser, product, count, DEFAULT_RUN_DATE))
    assert_same_rows(
        collect_sorted(top_products_from_files(spark, folder, output_dir=tmp_path)),
        expected,
    )

    uploads = [
        row for row in read_rows(folder, "log_files") if row[1] == "product_views"
    ]
    validation_results = [
        (*upload[:3], *read_upload(upload[1], upload[3])[0]) for upload in uploads
    ]
    rejected_df = Snapshots(
        spark, f"{tmp_path}/snapshots/rejected_files", FILES_SCHEMA
    ).read(DEFAULT_RUN_DATE)
    assert_same_rows(
        collect_sorted(rejected_df),
        [result for result in validation_results if result[3] != "ok"],
    )


def test_validates_edge_case_files(spark, tmp_path):
    long_field = '"' + 'a""b\n' * 200_000 + '"'
    cases = [
        (HEADER + f"A,{long_field},2024-12-01\n", ("ok", "", 1, 0)),
        (HEADER + 'A,27" screen,2024-12-01\nA,32" screen,2024-12-01', ("ok", "", 2, 0)),
        (HEADER + "A,p,2024-12-01" + ",surplus" * 50_000, ("ok", "", 1, 0)),
        (HEADER + '""\n \n,,\n\r\n\n', ("ok", "", 3, 0)),
        (
            HEADER
            + "A,p,2024-02-29\nA,p,2023-02-29\nA,p,0000-01-01\nA,p,2024-12-01 23:59:60",
            ("bad_date", "", 4, 3),
        ),
        (
            "advertiser_id, product_id,DATE\nA,p,junk",
            ("missing_columns", "date,product_id", 1, 0),
        ),
        ("\ufeff", ("missing_columns", "advertiser_id,date,product_id", 0, 0)),
    ]
    uploads = [
        (file_id, "product_views", "f", text) for file_id, (text, _) in enumerate(cases)
    ]
    validation_results = collect_sorted(
        validate_log_files(spark, write_tables(tmp_path, log_files=uploads))
    )
    assert [row[1:] for row in validation_results] == [
        expected for _, expected in cases
    ]


def test_multi_chunk_file_is_accepted_or_rejected_atomically(spark, tmp_path):
    num_records = 3 * RECORDS_PER_CHUNK
    text = HEADER + "".join(f'A,"p\n{i}",2024-12-01\n' for i in range(num_records))
    uploads = [
        (1, "product_views", "f", text),
        (2, "product_views", "f", text + "A,p,never"),
        (3, "misc", "f", text),
    ]
    folder = write_tables(tmp_path, log_files=uploads)
    assert collect_sorted(validate_log_files(spark, folder))[:2] == [
        (1, "ok", "", num_records, 0),
        (2, "bad_date", "", num_records + 1, 1),
    ]
    assert collect_sorted(parse_dates(spark, folder).filter("date IS NULL")) == [
        (2, num_records + 1, "never", None, None)
    ]
    assert_same_rows(
        collect_sorted(ingest_log_files(spark, folder)), accepted_rows(folder)
    )


def test_folder_uploads_are_ingested_exactly_once_after_interrupted_load(
    spark, tmp_path
):
    class FailingLedgerWarehouse(LogWarehouse):
        def _write(self, df, table_name, load_id):
            if table_name == "ledger":
                raise InterruptedError
            super()._write(df, table_name, load_id)

    inbox = tmp_path / "uploads"
    warehouse_path = str(tmp_path / "logs")
    inbox.mkdir()
    warehouse = LogWarehouse(spark, warehouse_path)
    (inbox / "product_views_1.csv").write_text(
        "\ufeffdate,product_id,advertiser_id\r\n2024-12-01,007,NA\r\n", "utf-8"
    )
    (inbox / "ads_views_1.csv").write_text(HEADER + "A,p,2024-12-01\n")
    warehouse.ingest(read_upload_folder(spark, str(inbox)))

    (inbox / "product_views_2.csv").write_text(HEADER + "A,p,2024-12-02 08:00:00\n")
    with pytest.raises(InterruptedError):
        FailingLedgerWarehouse(spark, warehouse_path).ingest(
            read_upload_folder(spark, str(inbox))
        )
    assert warehouse.events("product_views").count() == 1

    for _ in range(2):
        warehouse.ingest(read_upload_folder(spark, str(inbox)))
    views_df = warehouse.events("product_views").select(
        "advertiser_id", "product_id", "date"
    )
    assert collect_sorted(views_df) == [
        ("A", "p", date(2024, 12, 2)),
        ("NA", "007", date(2024, 12, 1)),
    ]
    quarantined_df = warehouse.quarantine().select(
        "dataset", "status", "missing", "content"
    )
    assert collect_sorted(quarantined_df) == [
        ("ads_views", "missing_columns", "type", HEADER + "A,p,2024-12-01\n")
    ]


def test_ledger_records_every_file_and_restored_folder_is_not_reingested(
    spark, tmp_path
):
    csv_text = HEADER + "A,p,2024-12-01\n"
    files = {
        "product_views/part-0.csv": (csv_text, "ok"),
        "2024-12-01_product_views.csv": (csv_text, "ok"),
        "Product_Views 100% #2.CSV": (csv_text, "ok"),
        "product_views/empty file.csv": ("", "missing_columns"),
        "orders.csv": (csv_text, "unknown_dataset"),
    }
    warehouse = LogWarehouse(spark, str(tmp_path / "logs"))
    for inbox in (tmp_path / "my uploads", tmp_path / "restored"):
        (inbox / "product_views").mkdir(parents=True)
        for name, (text, _) in files.items():
            (inbox / name).write_text(text)
        warehouse.ingest(read_upload_folder(spark, str(inbox)))

    statuses = sorted((name, status) for name, (_, status) in files.items())
    assert collect_sorted(warehouse.ledger().select("file_name", "status")) == statuses
    assert collect_sorted(warehouse.quarantine().select("file_name", "status")) == [
        row for row in statuses if row[1] != "ok"
    ]
    assert warehouse.events("product_views").count() == 3


def test_split_reads_of_large_files_match_whole_file_reads(spark, tmp_path):
    csv_text = HEADER + "".join(
        f'A,"p\n""{i % 3000}",2024-12-01\r\nB,27" screen,\n' for i in range(4000)
    )
    files = {
        "product_views 100% #1.csv": "\ufeff" + csv_text,
        "product_views_bad.csv": csv_text + "A,p,never",
        "product_views_unclosed.csv": csv_text
        + 'A,"open,2024-12-02\nA,q,2024-12-03\nA,r,2024-12-04\n',
        "product_views_blank.csv": "\n" * 200,
        "product_views_small.csv": HEADER + "A,p,2024-12-01\n",
        "ads_views.csv": csv_text,
    }
    inbox = tmp_path / "uploads"
    inbox.mkdir()
    for name, text in files.items():
        (inbox / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    whole_warehouse = LogWarehouse(spark, str(tmp_path / "whole"))
    split_warehouse = LogWarehouse(session, str(tmp_path / "split"))
    whole_warehouse.ingest(read_upload_folder(spark, str(inbox)))
    chunks_df = read_upload_folder(session, str(inbox), max_whole_bytes=100)
    split_warehouse.ingest(chunks_df)

    assert chunks_df.selectExpr("max(length(content))").first()[0] < len(csv_text) / 4
    assert collect_sorted(split_warehouse.ledger().drop("file_id")) == collect_sorted(
        whole_warehouse.ledger().drop("file_id")
    )
    views = [
        collect_sorted(warehouse.events("product_views").drop("file_id"))
        for warehouse in (split_warehouse, whole_warehouse)
    ]
    assert_same_rows(*views)
    assert len(views[0]) == 2 * 8000 + 3 + 1
    quarantined_chunks = collect_sorted(
        split_warehouse.quarantine()
        .filter("status = 'bad_date'")
        .select("dataset", "content")
    )
    assert sum(len(read_upload(*chunk)[1]) for chunk in quarantined_chunks) == 8001

    (inbox / "ads_views.csv").write_bytes(csv_text.replace("B,", "C,", 1).encode())
    rescanned_df = read_upload_folder(spark, str(inbox), max_whole_bytes=100).select(
        "file_id", "file_name"
    )
    new_files = set(collect_sorted(rescanned_df)) - set(
        collect_sorted(split_warehouse.ledger().select("file_id", "file_name"))
    )
    assert [name for _, name in new_files] == ["ads_views.csv"]


def test_prefilter_false_positive_remains_a_separate_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_records, "sieve", lambda df, lookup_df, keys: (df, df.limit(0))
    )
    records = ["id", "one", "two", '"a\nb"', '"c\nd"']
    (tmp_path / "log.csv").write_text("\n".join(records))
    records_df = csv_records.read_records(spark.read.text(str(tmp_path), lineSep="\n"))
    assert [row.record for row in records_df.orderBy("line").collect()] == records
