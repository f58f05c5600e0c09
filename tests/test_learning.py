"""Test fitted models against brute-force reference implementations and a holdout week."""

import json
import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank.learning.click_model import ClickModel, click_probability_model
from shelfrank.learning.effects import ctr_product_effects
from shelfrank.learning.exploration import (
    MIN_PROVEN_IMPRESSIONS,
    rank_with_exploration,
    exploring_recommendations,
)
from shelfrank.learning.forecast import SmoothingParams, view_forecast, weekly_views
from shelfrank.learning.segments import advertiser_segments, segment
from shelfrank.learning.smoothing import fit_prior, smoothed_top_ctr
from shelfrank.learning.suggestions import suggest_new_products
from shelfrank.operators.events import union_events
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.session import map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE
from tests.sample_data import make_edge_case_tables, write_tables
from tests.support import (
    count_ad_events,
    assert_same_rows,
    read_eligible_rows,
    collect_sorted,
    table,
)

TEST_WEEK_END = DEFAULT_RUN_DATE + timedelta(7)


@pytest.fixture
def on_both(spark, data_dir, odd_dir):
    """Run a query on the generated and edge-case datasets, returning (folder, result) pairs."""

    def run_query(query) -> list[tuple[str, pd.DataFrame]]:
        return map_concurrently(
            spark,
            lambda folder: (folder, query(spark, folder).toPandas()),
            [data_dir, odd_dir],
        )

    return run_query


def beta_binomial_log_likelihood(
    counts: pd.DataFrame, alpha: float, beta: float
) -> float:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    frequencies = (
        counts.assign(hits=counts.min(axis=1)).groupby(["hits", "impressions"]).size()
    )
    total = sum(
        count * log_beta(hits + alpha, trials - hits + beta)
        for (hits, trials), count in frequencies.items()
    )
    return total / len(counts) - log_beta(alpha, beta)


def least_squared_distance(points: np.ndarray, num_restarts: int = 200) -> float:
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < 4:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(
            best_inertia,
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum(),
        )
    return best_inertia


def test_ctr_effects_match_ten_reference_iterations(on_both):
    for folder, result in on_both(ctr_product_effects):
        counts = count_ad_events(read_eligible_rows(folder, "ads_views"))
        global_ctr = counts.clicks.sum() / counts.impressions.sum()
        effects = {"product_id": 1.0}
        for key, other_key in [PRODUCT_KEY, PRODUCT_KEY[::-1]] * 10:
            expected_clicks = (
                (counts.impressions * global_ctr * effects[other_key])
                .groupby(key)
                .transform("sum")
            )
            effects[key] = (1 + counts.clicks.groupby(key).transform("sum")) / (
                1 + expected_clicks
            )
        advertiser_effect, product_effect = (effects[key] for key in PRODUCT_KEY)
        expected = pd.concat(
            [
                advertiser_effect,
                product_effect,
                global_ctr * advertiser_effect * product_effect,
            ],
            axis=1,
        ).reset_index()
        assert_same_rows(
            result.itertuples(index=False), expected.itertuples(index=False)
        )


def test_fitted_prior_likelihood_is_no_worse_than_grid_search(on_both):
    for folder, result in on_both(smoothed_top_ctr):
        counts = count_ad_events(read_eligible_rows(folder, "ads_views"))
        assert_same_rows(
            result[[*PRODUCT_KEY, "clicks", "impressions"]].values,
            counts.reset_index().values,
        )
        (alpha,), (beta,) = set(result.alpha), set(result.beta)
        grid = [
            (mean * concentration, (1 - mean) * concentration)
            for mean in np.geomspace(0.04, 0.6, 25)
            for concentration in np.geomspace(1, 1000, 12)
        ]
        assert (
            beta_binomial_log_likelihood(counts, alpha, beta)
            >= max(beta_binomial_log_likelihood(counts, *params) for params in grid)
            - 1e-4
        )
        capped_clicks = np.minimum(result.clicks, result.impressions)
        assert np.allclose(
            result.smoothed_ctr,
            (capped_clicks + alpha) / (result.impressions + alpha + beta),
        )
        ordered = result.sort_values(
            ["smoothed_ctr", "product_id"], ascending=[False, True]
        )
        assert (
            ordered["rank"] == ordered.groupby("advertiser_id").cumcount() + 1
        ).all()


def test_fit_prior_recovers_parameters_from_large_counts(spark):
    rng = np.random.default_rng(1)
    impressions = rng.integers(10**4, 10**8, 5000)
    totals = pd.DataFrame(
        {
            "clicks": rng.binomial(impressions, rng.beta(3, 60, 5000)),
            "impressions": impressions,
        }
    )
    prior = fit_prior(spark.createDataFrame(totals))
    assert (prior.alpha, prior.beta) == pytest.approx((3, 60), rel=0.08)


def test_prior_mean_is_positive_with_zero_clicks(spark):
    prior = fit_prior(
        spark.range(1, 50).select(
            F.lit(0).alias("clicks"), F.col("id").alias("impressions")
        )
    )
    assert 0 < prior.alpha / (prior.alpha + prior.beta) < 1e-5


def test_click_model_beats_global_ctr_and_reproduces_predictions_after_reload(
    spark, data_dir, tmp_path
):
    result = click_probability_model(spark, data_dir, output_dir=tmp_path)
    predictions = result.toPandas()
    ads = read_eligible_rows(data_dir, "ads_views", TEST_WEEK_END)
    assert_same_rows(
        predictions[[*PRODUCT_KEY, "clicks", "impressions"]].values,
        count_ad_events(ads[ads.age < 0]).reset_index().values,
    )
    assert predictions.predicted_ctr.between(0, 1, inclusive="neither").all()

    def log_loss(probability) -> float:
        capped_clicks = np.minimum(predictions.clicks, predictions.impressions)
        return -(
            capped_clicks * np.log(probability)
            + (predictions.impressions - capped_clicks) * np.log(1 - probability)
        ).sum()

    train_counts = ads[ads.age >= 0].type.value_counts()
    losses = {
        "model": log_loss(predictions.predicted_ctr),
        "overall_rate": log_loss(train_counts["click"] / train_counts["impression"]),
    }
    assert losses["model"] < 0.99 * losses["overall_rate"]
    assert json.loads((tmp_path / "evaluation.json").read_text()) == pytest.approx(
        {"rows": len(predictions), **losses}
    )
    assert_same_rows(
        collect_sorted(
            ClickModel.load(spark, f"{tmp_path}/model").predict(
                result.drop("predicted_ctr")
            )
        ),
        collect_sorted(result),
    )


def test_forecast_beats_both_baselines(spark, data_dir, tmp_path):
    result = view_forecast(spark, data_dir, output_dir=tmp_path).toPandas()
    views = read_eligible_rows(data_dir, "product_views", TEST_WEEK_END)
    period_flags = views[PRODUCT_KEY].assign(
        past=views.age >= 0, last=views.age.between(0, 6), actual=views.age < 0
    )
    assert_same_rows(
        result.drop(columns="forecast_views").values,
        period_flags.groupby(PRODUCT_KEY).sum().query("past > 0").reset_index().values,
    )
    forecasts = {
        "model": result.forecast_views,
        "last_week": result.last_week_views,
        "seventh_of_past": result.past_views / 7,
    }
    errors = {
        name: (forecast - result.actual_views).abs().sum()
        for name, forecast in forecasts.items()
    }
    assert (result.forecast_views >= 0).all() and errors["model"] < min(
        errors["last_week"], errors["seventh_of_past"]
    )
    assert json.loads((tmp_path / "evaluation.json").read_text()) == pytest.approx(
        {"rows": len(result), **errors}
    )


def test_forecast_includes_views_of_any_age(spark):
    views = table(
        spark,
        "product_views",
        [("A", "p", DEFAULT_RUN_DATE - timedelta(weeks=9))] * 3072,
    )
    weekly_df = weekly_views(
        views, table(spark, "advertiser_ids", [("A",)]), DEFAULT_RUN_DATE
    )
    assert collect_sorted(
        weekly_df.select(SmoothingParams(decay=0.5, level=1.0).forecast())
    ) == [(3.0,)]


@pytest.mark.parametrize(
    ("function", "column"),
    [(click_probability_model, "predicted_ctr"), (view_forecast, "forecast_views")],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, function, column
):
    tables = make_edge_case_tables()
    for table_name in ("ads_views", "product_views"):
        future_rows = [
            row for row in tables[table_name] if row[-2] and row[-2] > DEFAULT_RUN_DATE
        ]
        tables[table_name] += [
            row for row in future_rows if "impression" not in row
        ] * 3
    folders = [odd_dir, write_tables(tmp_path, **tables)]
    assert_same_rows(
        *map_concurrently(
            spark,
            lambda folder: collect_sorted(
                function(spark, folder).select(*PRODUCT_KEY, column)
            ),
            folders,
        )
    )


def test_suggestions_are_complete_and_beat_popularity_baseline(on_both, data_dir):
    for folder, result in on_both(suggest_new_products):
        views = read_eligible_rows(folder, "product_views", TEST_WEEK_END)
        train_views, holdout_pairs = views[views.age >= 0], set(
            map(tuple, views[views.age < 0][PRODUCT_KEY].values)
        )
        popular_products = list(
            train_views.groupby("product_id")
            .size()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        suggestions_by_advertiser = dict(
            list(result.sort_values("rank").groupby("advertiser_id"))
        )
        baseline_hits = 0
        for advertiser, catalog in (
            train_views.groupby("advertiser_id").product_id.agg(set).items()
        ):
            candidates = [
                product for product in popular_products if product not in catalog
            ]
            suggestions = suggestions_by_advertiser.pop(advertiser)
            assert list(suggestions["rank"]) == list(
                range(1, min(10, len(candidates)) + 1)
            )
            assert suggestions.product_id.is_unique and set(
                suggestions.product_id
            ) <= set(candidates)
            assert (
                np.isfinite(suggestions.score).all()
                and suggestions.score.is_monotonic_decreasing
            )
            baseline_hits += sum(
                (advertiser, product) in holdout_pairs for product in candidates[:10]
            )
        assert not suggestions_by_advertiser
        if folder == data_dir:
            assert (
                len(holdout_pairs & set(map(tuple, result[PRODUCT_KEY].values)))
                > baseline_hits
            )


def test_segments_are_a_good_local_optimum(on_both):
    for folder, result in on_both(advertiser_segments):
        views = read_eligible_rows(folder, "product_views")
        counts = pd.crosstab(views.advertiser_id, views.date.dt.weekday)
        assert_same_rows(
            result[["advertiser_id", "views"]].values, counts.sum(axis=1).items()
        )
        profiles = (
            counts.div(counts.sum(axis=1), axis=0).loc[result.advertiser_id].values
        )
        assert set(result.segment) == {0, 1, 2, 3}
        centroids = np.array(
            [
                profiles[result.segment == segment_id].mean(axis=0)
                for segment_id in range(4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert np.allclose(
            result.distance, distances[np.arange(len(result)), result.segment]
        )
        assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.98
        assert (result.distance**2).sum() <= 1.5 * least_squared_distance(profiles)


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_segment_count_is_limited_by_distinct_profiles(spark, distinct):
    weekdays = [0] * 200 + list(range(distinct))
    rows = [
        (str(i), 1, [float(day == weekday) for day in range(7)])
        for i, weekday in enumerate(weekdays)
    ]
    result = segment(
        spark.createDataFrame(
            rows, "advertiser_id string, views long, profile array<double>"
        )
    )
    assert collect_sorted(result.select("segment", "distance").distinct()) == [
        (segment_id, 0.0) for segment_id in range(distinct)
    ]


def test_exploration_rankings_are_point_in_time_correct(spark, odd_dir):
    result = exploring_recommendations(spark, odd_dir).toPandas()
    ads = read_eligible_rows(odd_dir, "ads_views").query(
        "type in ('click', 'impression')"
    )
    events = pd.concat([ads, read_eligible_rows(odd_dir, "product_views")])
    for age in (0, 9, 21):
        events_to_date = events[events.age >= age]
        impressions = (
            (events_to_date.type == "impression")
            .groupby([events_to_date.advertiser_id, events_to_date.product_id])
            .sum()
        )
        rankings = result[result.date == DEFAULT_RUN_DATE - timedelta(age)].sort_values(
            "rank"
        )
        assert set(rankings.advertiser_id) == set(events_to_date.advertiser_id)
        for advertiser, ranking in rankings.groupby("advertiser_id"):
            assert list(ranking["rank"]) == list(
                range(1, min(20, len(impressions[advertiser])) + 1)
            )
            assert ranking.product_id.is_unique
            assert list(ranking.impressions) == list(
                impressions[advertiser][ranking.product_id]
            )
    assert (
        (result.role == "proven") == (result.impressions >= MIN_PROVEN_IMPRESSIONS)
    ).all()


def test_exploration_rotates_cold_start_products_and_retains_top_performers(spark):
    start_date = date(2024, 12, 1)
    end_date = date(2024, 12, 30)
    event_types = {
        f"old{clicks:02d}": ["impression"] * 60 + ["click"] * clicks
        for clicks in range(25)
    }
    ads = table(
        spark,
        "ads_views",
        [
            ("A", product, event_type, start_date)
            for product in event_types
            for event_type in event_types[product]
        ],
    )
    views = table(
        spark, "product_views", [("A", f"new{i}", start_date) for i in range(20)]
    )
    rankings = rank_with_exploration(
        union_events(ads, views),
        table(spark, "advertiser_ids", [("A",)]),
        start_date,
        end_date,
    ).toPandas()
    exploring = rankings[rankings.role == "exploring"]
    proven = rankings[rankings.role == "proven"]
    assert (
        set(exploring["rank"]) == {4, 8, 12, 16, 20}
        and exploring.product_id.nunique() == 20
    )
    assert (
        set(proven.product_id) == set(sorted(event_types)[-15:])
        and len(proven) == 15 * 30
    )
