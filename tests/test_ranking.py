"""Example-based and property-based tests for the view-count and CTR rankings."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.models import TOP_CTR, TOP_PRODUCTS
from shelfrank.operators.filters import filter_log
from shelfrank.operators.ranking import rank, rank_for_dates
from shelfrank.plans.alternatives.recency import rank_by_decayed_views
from shelfrank.plans.daily.replay import (
    Cutoff,
    replay_attempts,
    group_into_monotonic_series,
)
from tests.support import assert_same_rows, collect_sorted, table

DAY = date(2024, 11, 29)
BEFORE = DAY - timedelta(1)
AFTER = DAY + timedelta(1)

VIEWS = [
    ("A", "p2", DAY),
    ("A", "p2", DAY),
    ("A", "p1", BEFORE),
    ("A", "p1", DAY),
    ("A", "p3", DAY),
    ("A", "p3", AFTER),
    ("A", None, DAY),
    ("A", "p1", None),
    ("B", "p1", date(2024, 11, 1)),
    ("X", "p1", DAY),
    (None, "p1", DAY),
]
ADS = [
    ("A", "p1", "impression", BEFORE),
    ("A", "p1", "impression", DAY),
    ("A", "p1", "click", DAY),
    ("A", "p1", "Click", DAY),
    ("A", "p1", "click", AFTER),
    ("A", "p2", "impression", DAY),
    ("A", "p2", "click", DAY),
    ("A", "p2", "click", DAY),
    ("A", "p3", "click", DAY),
    ("B", "p1", "impression", DAY),
    ("X", "p1", "impression", DAY),
    ("X", "p1", "click", DAY),
]

days = st.dates(DAY, DAY + timedelta(8))


@pytest.fixture(scope="module")
def advertisers(spark):
    return table(spark, "advertiser_ids", [("A",), ("A",), ("B",), ("Z",), (None,)])


def test_filter_log_keeps_null_products_but_drops_null_dates_and_advertisers(
    spark, advertisers
):
    assert (
        filter_log(table(spark, "product_views", VIEWS), advertisers, DAY).count() == 7
    )
    assert filter_log(table(spark, "ads_views", ADS), advertisers, DAY).count() == 9


def test_views_are_cumulative_and_ties_break_by_lowest_product_id(spark, advertisers):
    views = table(spark, "product_views", VIEWS)
    expected = [
        ("A", "p1", 2, DAY),
        ("A", "p2", 2, DAY),
        ("A", "p3", 1, DAY),
        ("B", "p1", 1, DAY),
    ]
    assert collect_sorted(rank(TOP_PRODUCTS, views, advertisers, DAY)) == expected
    assert collect_sorted(rank(TOP_PRODUCTS, views, advertisers, DAY, k=1)) == [
        expected[0],
        expected[3],
    ]


def test_ctr_requires_clicks_and_impressions_and_may_exceed_one(spark, advertisers):
    ranking = rank(TOP_CTR, table(spark, "ads_views", ADS), advertisers, DAY)
    assert collect_sorted(ranking) == [
        ("A", "p1", 1, 2, 0.5, DAY),
        ("A", "p2", 2, 1, 2.0, DAY),
    ]


def test_top_k_limit_is_enforced_with_ties(spark, advertisers):
    products = [f"p{i:02d}" for i in range(25)]
    views = table(
        spark, "product_views", [("A", product, DAY) for product in reversed(products)]
    ).repartition(5)
    assert [
        row[1] for row in collect_sorted(rank(TOP_PRODUCTS, views, advertisers, DAY))
    ] == products[:20]


def test_numeric_ids_break_ties_numerically(spark):
    views = spark.createDataFrame(
        [(1, 10, DAY), (1, 9, DAY)], "advertiser_id int, product_id int, date date"
    )
    assert collect_sorted(
        rank(TOP_PRODUCTS, views, spark.range(2).toDF("advertiser_id"), DAY, k=1)
    ) == [(1, 9, 1, DAY)]


def test_replays_year_of_attempts_in_one_pass(spark, advertisers):
    run_times = [datetime(2024, 1, 1, 23) + timedelta(i) for i in range(366)]
    attempts = [
        (run_id, run_time, 1, run_time + timedelta(1), "success")
        for run_id, run_time in enumerate(run_times)
    ]
    views = table(
        spark,
        "product_views",
        [
            ("A", "p", run_time.date(), run_time + timedelta(2))
            for run_time in run_times
        ],
    )
    replayed_df = replay_attempts(
        TOP_PRODUCTS, views, advertisers, table(spark, "scheduled_runs", attempts)
    )
    assert collect_sorted(replayed_df) == [
        (i, "A", "p", i, run_times[i].date()) for i in range(1, 366)
    ]


@pytest.mark.parametrize("column", ["advertiser_id", "product_id", "type", "date"])
def test_missing_column_fails_fast(spark, advertisers, column):
    with pytest.raises(ValueError, match=f"Missing required columns \\['{column}'\\]"):
        rank(TOP_CTR, table(spark, "ads_views", ADS).drop(column), advertisers, DAY)


def test_decayed_ranking_rounds_half_up_and_keeps_zero_scores(spark, advertisers):
    ages = {"new": 6, "week": 7, "quarter": 13 * 7, "ancient": 20_000}
    views = table(
        spark,
        "product_views",
        [("A", product, DAY - timedelta(age)) for product, age in ages.items()],
    )
    ranking = rank_by_decayed_views(views, advertisers, DAY).select("rank", "score")
    assert collect_sorted(ranking) == [
        (1, 1.0),
        (2, 0.5),
        (3, 0.000122070313),
        (4, 0.0),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from("AAX"),
            st.sampled_from("pqr"),
            st.sampled_from(["click", "impression"]),
            days,
        ),
        min_size=30,
    ),
    dates=st.sets(days, max_size=5),
)
def test_rank_for_dates_matches_per_date_recomputation(
    spark, advertisers, events, dates
):
    expected = []
    for run_date in dates:
        event_counts = Counter(
            (product, event_type)
            for advertiser, product, event_type, day in events
            if advertiser == "A" and day <= run_date
        )
        product_totals = [
            (
                product,
                event_counts[product, "click"],
                event_counts[product, "impression"],
            )
            for product in "pqr"
        ]
        rows = [
            ("A", product, clicks, impressions, clicks / impressions, run_date)
            for product, clicks, impressions in product_totals
            if clicks and impressions
        ]
        expected += sorted(rows, key=lambda row: -row[4])[:2]
    assert_same_rows(
        collect_sorted(
            rank_for_dates(
                TOP_CTR, table(spark, "ads_views", events), advertisers, dates, k=2
            )
        ),
        expected,
    )


@settings(database=None)
@given(
    st.sets(
        st.builds(
            Cutoff, days, st.datetimes(datetime(2024, 12, 1), datetime(2024, 12, 9))
        )
    )
)
def test_each_cutoff_belongs_to_exactly_one_monotonic_series(cutoffs):
    all_series = group_into_monotonic_series(cutoffs)
    assert sorted(cutoff for series in all_series for cutoff in series) == sorted(
        cutoffs
    )
    for series in all_series:
        assert all(
            a.date <= b.date and a.started_at <= b.started_at
            for a, b in zip(series, series[1:])
        )
