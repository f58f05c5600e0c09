"""Test serving queries: sort order, advertiser filtering and JSON response documents."""

import json
from collections import defaultdict
from datetime import date, timedelta

import pytest

from shelfrank.models import MODELS, TOP_PRODUCTS, get_model_by_name
from shelfrank.plans.serving.documents import (
    history_documents,
    recommendation_documents,
)
from shelfrank.plans.serving.reads import (
    latest_top_products,
    recent_winners,
    recommendations,
)
from shelfrank.plans.steps.ranking_steps import sort_by_advertiser_score
from shelfrank.plans.steps.serving_steps import daily_winner, latest_snapshot
from tests.sample_data import read_rows
from tests.support import (
    NO_BROADCAST,
    final_plan,
    collect_sorted,
    list_scratch_folders,
    session_with,
    table,
)

HISTORY = [
    ("A", "p2", 40, date(2024, 12, 10)),
    ("A", "p1", 50, date(2024, 12, 10)),
    ("A", "p2", 30, date(2024, 12, 8)),
    ("A", "p1", 30, date(2024, 12, 8)),
    ("A", "p3", 20, date(2024, 12, 4)),
    ("A", "p1", 10, date(2024, 12, 3)),
    ("B", "p9", 5, date(2024, 11, 30)),
]


def read_stored_lists(folder: str, model) -> dict:
    """Return stored ranking items keyed by advertiser and date, sorted by descending score."""
    rankings = defaultdict(lambda: defaultdict(list))
    for advertiser, product, *_, score, day in sorted(
        read_rows(folder, model.table), key=lambda row: (-row[-2], row[1])
    ):
        rankings[advertiser][day].append({"product_id": product, model.score: score})
    return rankings


def test_advertiser_recommendations_are_sorted_by_rank(spark):
    history = table(spark, "top_products", HISTORY)

    def get_ranked_products(advertiser: str) -> list[tuple]:
        return [
            (row.rank, row.product_id)
            for row in recommendations(TOP_PRODUCTS, history, advertiser).collect()
        ]

    assert get_ranked_products("A") == [(1, "p1"), (2, "p2")]
    assert get_ranked_products("B") == [(1, "p9")]
    assert get_ranked_products("a") == []


def test_advertiser_history_is_sorted_newest_first_without_gap_filling(spark):
    history = table(spark, "top_products", HISTORY)
    winners = recent_winners(TOP_PRODUCTS, history, "A").collect()
    assert [(row.date.day, row.product_id) for row in winners] == [
        (10, "p1"),
        (8, "p1"),
        (4, "p3"),
    ]
    assert recent_winners(TOP_PRODUCTS, history, "unknown").isEmpty()


def test_advertiser_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(advertiser_id,big)" in final_plan(
        latest_top_products(spark, odd_dir, advertiser="big")
    )


def test_reads_above_broadcast_threshold_create_no_scratch_folders(spark, odd_dir):
    low_threshold_session = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    folders_before = list_scratch_folders(spark)
    for advertiser in ("big", None):
        assert (
            latest_top_products(low_threshold_session, odd_dir, advertiser).count() > 0
        )
    assert list_scratch_folders(spark) <= folders_before


@pytest.mark.parametrize("documents", [recommendation_documents, history_documents])
def test_documents_are_unchanged_when_histories_are_prefiltered(
    spark, odd_dir, documents
):
    assert collect_sorted(
        documents(session_with(spark, NO_BROADCAST), odd_dir)
    ) == collect_sorted(documents(spark, odd_dir))


def test_model_lookup_requires_exact_name():
    assert get_model_by_name("TopProducts") is TOP_PRODUCTS
    with pytest.raises(ValueError, match="Unknown model"):
        get_model_by_name("topctr")


@pytest.mark.parametrize(
    ("function", "order"),
    [
        (
            sort_by_advertiser_score,
            lambda row: (row.advertiser_id, -row.ctr, row.product_id),
        ),
        (latest_snapshot, lambda row: (row.advertiser_id, -row.views, row.product_id)),
        (daily_winner, lambda row: (row.advertiser_id, -row.date.toordinal())),
    ],
)
def test_ordered_queries_return_sorted_rows(spark, odd_dir, function, order):
    rows = function(spark, odd_dir).collect()
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize("fixture", ["data_dir", "odd_dir"])
def test_recommendation_documents(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    rankings_by_model = {
        model.name: read_stored_lists(folder, model) for model in MODELS
    }
    requested_keys = {
        (advertiser, model)
        for _, _, endpoint, advertiser, model in read_rows(folder, "api_requests")
        if endpoint == "recommendations"
        and advertiser is not None
        and model in rankings_by_model
    }
    responses = recommendation_documents(spark, folder).collect()
    assert sorted((row.advertiser_id, row.model) for row in responses) == sorted(
        requested_keys
    )
    for row in responses:
        items_by_date = rankings_by_model[row.model][row.advertiser_id]
        items = items_by_date[max(items_by_date)] if items_by_date else []
        assert json.loads(row.document) == {"recommendations": items}
        assert (row.item_count, row.first_product) == (
            len(items),
            items[0]["product_id"] if items else None,
        )


@pytest.mark.parametrize("fixture", ["data_dir", "odd_dir"])
def test_history_documents(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    rankings_by_model = {
        model.label: read_stored_lists(folder, model) for model in MODELS
    }
    requested_advertisers = {
        row[3] for row in read_rows(folder, "api_requests") if row[2] == "history"
    } - {None}

    def get_expected_winners(items_by_date: dict) -> list[dict]:
        recent_dates = [
            day
            for day in sorted(items_by_date, reverse=True)
            if day >= max(items_by_date) - timedelta(6)
        ]
        return [
            {**items_by_date[day][0], "date": day.isoformat()} for day in recent_dates
        ]

    responses = history_documents(spark, folder).collect()
    assert sorted(row.advertiser_id for row in responses) == sorted(
        requested_advertisers
    )
    for row in responses:
        expected = {
            label: get_expected_winners(rankings[row.advertiser_id])
            for label, rankings in rankings_by_model.items()
        }
        assert json.loads(row.document) == {"history": expected}
        assert (row.top_products_days, row.top_ctr_days) == (
            len(expected["top_products"]),
            len(expected["top_ctr"]),
        )
