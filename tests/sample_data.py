"""Small input tables for tests. All values, including the malformed ones, are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.schemas import TABLE_SCHEMAS
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE, run_dates

# IDs often mishandled by CSV parsers, databases or sorting. The last two swap order when compared as UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "p01 ",
    " p01",
    "P01",
    "007",
    "7",
    "NA",
    "null",
    '27", matte',
    '"quoted"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#hash",
    "x" * 1500,
    "\N{LATIN SMALL LETTER N WITH TILDE}",
    "n\N{COMBINING TILDE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER P}",
    "\N{WRAPPED PRESENT}",
]

PRODUCTS = [f"p{index:02d}" for index in range(30)] + EDGE_CASE_IDS
ACTIVE_ADVERTISERS = [
    "big",
    "A",
    "a",
    "A ",
    "",
    "007",
    "NA",
    'shop "one", two\nthree',
    *(f"small{index}" for index in range(12)),
]


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``. Omitted trailing columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip_longest(schema.names, row)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write the given rows to ``folder`` as Parquet tables. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def to_csv_text(rows: Iterable[Iterable], **dialect: object) -> str:
    """Serialize rows with the standard library CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, invalid values and skew (one advertiser has a third of the rows)."""
    rng = random.Random(seed)
    ads = [_random_ad_event(rng) for _ in range(6000)] + _make_bot_clicks()
    views = [_random_event(rng) for _ in range(3000)]
    entries = [_random_history_entry(rng) for _ in range(3000)]
    ctr_entries = [
        (*_random_history_entry(rng), rng.randint(1, 4)) for _ in range(3000)
    ]
    tables = {
        "advertiser_ids": [
            (name,) for name in [*ACTIVE_ADVERTISERS, "big", "big", None, "silent"]
        ],
        "ads_views": ads + ads[:200],
        "product_views": views + views[:200],
        "top_products": entries + entries[:100],
        "top_ctr_products": [
            (advertiser, product, clicks, impressions, clicks / impressions, day)
            for advertiser, product, impressions, day, clicks in ctr_entries
            + ctr_entries[:100]
            if advertiser != "a"
        ],
        "api_requests": [_random_request(rng, request_id) for request_id in range(500)],
        "scheduled_runs": [_random_attempt(rng, run_id) for run_id in range(30)],
        "log_files": [_random_upload(rng, file_id) for file_id in range(60)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.03 else value


def _random_advertiser(rng: random.Random) -> str:
    return (
        "big" if rng.random() < 1 / 3 else rng.choice([*ACTIVE_ADVERTISERS, "inactive"])
    )


def _random_time_near_run_start(rng: random.Random, day: date) -> datetime:
    """Return a timestamp near the start of the run for ``day``, often within one microsecond of it."""
    start = datetime.combine(day + timedelta(1), time(23))
    if rng.random() < 0.3:
        return start + timedelta(microseconds=rng.choice([-1, 0, 1]))
    return start + timedelta(minutes=rng.randint(-5000, 1500))


def _random_event(rng: random.Random) -> tuple:
    advertiser = _random_advertiser(rng)
    if advertiser.startswith("small"):
        index = int(advertiser.removeprefix("small"))
        product = f"niche{index + 3 * (index // 5) + rng.randint(0, index % 3 + 1)}"
    else:
        product = rng.choice(PRODUCTS)
    day = DEFAULT_RUN_DATE + timedelta(rng.randint(-32, 9))
    if rng.random() < 0.01:
        day = rng.choice([date(1970, 1, 1), date(2024, 7, 1), date(2036, 2, 7)])
    return tuple(
        _maybe_null(rng, value)
        for value in (advertiser, product, day, _random_time_near_run_start(rng, day))
    )


def _random_ad_event(rng: random.Random) -> tuple:
    advertiser, product, day, received_at = _random_event(rng)
    event_type = rng.choices(
        ["impression", "click", "Click", "click ", "", None], [60, 30, 2, 2, 2, 2]
    )[0]
    return (
        advertiser,
        product,
        "impression" if advertiser == "NA" else event_type,
        day,
        received_at,
    )


def _make_bot_clicks() -> list[tuple]:
    """Generate click sequences around midnight, with gaps at and just above the burst threshold."""
    day = date(2024, 12, 10)
    click_patterns = {
        "p01": (10, timedelta(seconds=60)),
        "p02": (30, timedelta(seconds=60, microseconds=1)),
        "p03": (9, timedelta(0)),
    }
    start = datetime.combine(day, time(23, 55, 30))
    return [
        ("A", product, "click", day, start + gap * step)
        for product, (clicks, gap) in click_patterns.items()
        for step in range(clicks)
    ]


def _random_history_entry(rng: random.Random) -> tuple:
    advertiser = _random_advertiser(rng)
    last_day = {
        "A": date(2024, 12, 3),
        "007": date(2024, 12, 23),
        "NA": FIRST_RUN_DATE,
    }.get(advertiser, DEFAULT_RUN_DATE)
    day = rng.choice(
        [
            day
            for day in run_dates(FIRST_RUN_DATE, last_day)
            if day.day not in (6, 12, 13, 17)
        ]
    )
    return advertiser, rng.choice(PRODUCTS), rng.randint(1, 6), day


def _random_request(rng: random.Random, request_id: int) -> tuple:
    requested_at = _random_time_near_run_start(
        rng, FIRST_RUN_DATE + timedelta(rng.randint(-1, 24))
    )
    endpoint = rng.choices(["recommendations", "history", "stats"], [6, 3, 1])[0]
    advertiser = rng.choice([_random_advertiser(rng)] * 8 + ["unknown", None])
    model = rng.choices(["TopProducts", "TopCTR", "topctr", None], [5, 5, 1, 1])[0]
    return request_id, requested_at, endpoint, advertiser, model


def _random_attempt(rng: random.Random, run_id: int) -> tuple:
    day = FIRST_RUN_DATE + timedelta(rng.randint(-1, 22))
    started_at = datetime.combine(
        day + timedelta(rng.choice([1, 1, 1, 4, 12])), time(23)
    )
    started_at = rng.choice([started_at] * 7 + [None])
    state = rng.choice(["success"] * 4 + ["failed", None])
    return run_id, datetime.combine(day, time(23)), 1, started_at, state


def _random_upload(rng: random.Random, file_id: int) -> tuple:
    columns = rng.sample(
        ["advertiser_id", "product_id", "type", "date", "note"],
        rng.choices([5, 4], [4, 1])[0],
    )
    bad_dates = [
        "2024-11-31",
        "2024-12-1",
        " 2024-12-01",
        "2024-12-01T08:00:00",
        "2024-12-01 24:00:00",
        "2024-12-01\n",
    ]
    records = []
    for _ in range(rng.choice([0, 1, 30, 30, 60])):
        advertiser, product, event_type, day, _ = _random_ad_event(rng)
        raw_date = (
            rng.choice(bad_dates)
            if rng.random() < 0.005
            else day and f"{day}{rng.choice(['', ' 23:59:59'])}"
        )
        fields = {
            "advertiser_id": advertiser,
            "product_id": product,
            "type": event_type,
            "date": raw_date,
            "note": "a,b",
        }
        records.append(
            [*(fields[name] for name in columns), "surplus"][
                : rng.choices([len(columns), 9, 2, 0], [20, 1, 1, 1])[0]
            ]
        )
    text = to_csv_text(
        [columns, *records],
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    content = rng.choices(
        [text, "\ufeff" + text, "\r\n" + text, text.rstrip("\r\n"), "", None],
        [8, 3, 2, 3, 1, 1],
    )[0]
    dataset = rng.choice(["ads_views", "product_views"])
    return file_id, dataset, f"{dataset}_{file_id % 50}.csv", content
