"""Test that sketch estimates match exact results within their documented error bounds."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank.plans.alternatives.sketches import (
    approx_ctr_quantiles,
    approx_top_products,
    approx_weekly_distinct_products,
    build_daily_sketches,
    estimate_top_products,
    estimate_ctr_quantiles,
    estimate_weekly_distinct_products,
)
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from tests.support import count_ad_events, read_eligible_rows, table


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_lists(estimates: pd.DataFrame, view_counts: pd.Series) -> None:
    assert set(estimates.advertiser_id) == set(view_counts.index.get_level_values(0))
    for advertiser, ranking in estimates.sort_values("rank").groupby("advertiser_id"):
        exact_counts = view_counts[advertiser]
        error_bound = exact_counts.sum() / 1000
        assert list(ranking["rank"]) == list(range(1, min(20, len(exact_counts)) + 1))
        assert (
            ranking.product_id.is_unique and ranking.est_views.is_monotonic_decreasing
        )
        assert set(ranking.total_views) == {exact_counts.sum()}
        assert (
            np.abs(
                exact_counts[ranking.product_id].values - ranking.est_views.values
            ).max()
            <= error_bound
        )
        assert (
            exact_counts.drop(ranking.product_id)
            <= exact_counts[ranking.product_id].min() + 2 * error_bound
        ).all()


def assert_close_quantiles(row, ctrs: np.ndarray) -> None:
    assert row.products == len(ctrs) and row.p50 <= row.p90 <= row.p99
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        ranks = np.flatnonzero(np.sort(ctrs) == estimate) + 1
        assert np.abs(ranks - quantile * len(ctrs)).min() <= 0.01 * len(ctrs) + 1


def test_approx_top_products(spark, folder):
    view_counts = (
        read_eligible_rows(folder, "product_views").groupby(PRODUCT_KEY).size()
    )
    assert_close_lists(approx_top_products(spark, folder).toPandas(), view_counts)


def test_returns_full_rankings_when_catalog_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    is_even = row_id % 2 == 0
    is_heavy_hitter = row_id % 10 == 1
    events = spark.range(1_000_000, numPartitions=8).select(
        F.when(is_even, "even").otherwise("peaked").alias("advertiser_id"),
        F.when(is_heavy_hitter, -F.floor(F.sqrt(row_id % 997)))
        .otherwise(row_id)
        .cast("string")
        .alias("product_id"),
    )
    advertisers = table(spark, "advertiser_ids", [("even",), ("peaked",)])
    estimates = estimate_top_products(events, advertisers, fan_in=2).toPandas()
    assert_close_lists(
        estimates, events.toArrow().to_pandas().groupby(PRODUCT_KEY).size()
    )


def test_approx_weekly_distinct_products(spark, folder):
    views = read_eligible_rows(folder, "product_views")
    exact_counts = {}
    for age in range(22):
        weekly_counts = (
            views[views.age.between(age, age + 6)]
            .groupby("advertiser_id")
            .product_id.agg(["size", "nunique"])
        )
        exact_counts |= {
            (advertiser, DEFAULT_RUN_DATE - timedelta(age)): counts
            for advertiser, *counts in weekly_counts.itertuples()
        }
    estimates = approx_weekly_distinct_products(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        num_views, num_products = exact_counts[row[:2]]
        assert row.views == num_views and row.est_products >= 1
        assert abs(row.est_products - num_products) <= max(2, 0.05 * num_products)


def test_large_catalog_sketches_are_bounded_in_size_and_mergeable(spark):
    start_date = date(2024, 12, 1)
    end_date = date(2024, 12, 7)
    events = spark.range(700_000).select(
        F.lit("A").alias("advertiser_id"),
        (F.col("id") % 300_000).cast("string").alias("product_id"),
        F.date_add(F.lit(start_date), (F.col("id") / 100_000).cast("int")).alias(
            "date"
        ),
    )
    sketches = build_daily_sketches(events)
    assert sketches.agg(F.max(F.length("products"))).first()[0] < 17_000
    weekly_estimate = estimate_weekly_distinct_products(
        sketches, end_date, end_date
    ).first()
    assert (weekly_estimate.views, weekly_estimate.est_products) == (
        700_000,
        pytest.approx(300_000, rel=0.05),
    )


def test_approx_ctr_quantiles(spark, folder):
    counts = count_ad_events(read_eligible_rows(folder, "ads_views"))
    ctrs = counts.clicks / counts.impressions
    estimates = approx_ctr_quantiles(spark, folder).collect()
    assert sorted(row.advertiser_id for row in estimates) == sorted(
        set(ctrs.index.get_level_values(0))
    )
    for row in estimates:
        assert_close_quantiles(row, ctrs[row.advertiser_id].values)


def test_approx_ctr_quantiles_for_large_catalog(spark):
    num_products = 200_000
    totals = spark.range(num_products).selectExpr(
        "'A' AS advertiser_id",
        f"id * 7919 % {num_products} AS clicks",
        f"{num_products} AS impressions",
    )
    assert_close_quantiles(
        estimate_ctr_quantiles(totals).first(), np.arange(num_products) / num_products
    )
