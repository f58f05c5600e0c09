"""Empirical Bayes smoothing of click-through rates, using a prior fitted on all products."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.rates import capped_clicks
from shelfrank.operators.events import ad_events, product_totals
from shelfrank.operators.numbering import ranking_order, number_within
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

# Counts below this get their own histogram bin; larger counts share bins with a relative width of 0.1%.
BINS_PER_LOG_UNIT = 1000
# Upper bound on the absolute values of log(alpha) and log(beta) during the search.
LOG_LIMIT = 16.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on the click-through rate, with pseudo-counts of ``alpha`` clicks and ``beta`` non-clicks."""

    alpha: float
    beta: float

    def smoothed_rate(self) -> Column:
        """Return the posterior mean rate, computed from the ``clicks`` and ``impressions`` columns."""
        return (capped_clicks() + self.alpha) / (
            F.col("impressions") + self.alpha + self.beta
        )


def fit_prior(totals: DataFrame) -> BetaPrior:
    """Fit a beta-binomial prior to the click and impression counts by maximum likelihood.

    The log-likelihood is a sum of three terms that depend only on successes, failures and trials respectively.
    A single pass therefore builds three histograms, each with at most 44,000 bins for any 64-bit counts,
    and the optimization needs no further scan of the data.
    """
    counts = F.array(
        capped_clicks(), F.col("impressions") - capped_clicks(), "impressions"
    )
    bins = (
        totals.filter(F.col("impressions") > 0)
        .select(F.posexplode(counts).alias("term", "count"))
        .groupBy("term", F.floor(F.log1p("count") * BINS_PER_LOG_UNIT))
        .agg(F.avg("count").alias("value"), F.count("*").alias("rows"))
        .select("term", "value", "rows")
    )
    histogram = sorted(bins.collect())
    num_products = sum(num_rows for term, _, num_rows in histogram if term == 0)
    if not num_products:
        return BetaPrior(1.0, 1.0)

    def mean_log_likelihood(log_alpha: float, log_beta: float) -> float:
        alpha = math.exp(log_alpha)
        beta = math.exp(log_beta)
        shapes = (alpha, beta, alpha + beta)
        signs = (1, 1, -1)
        log_gammas = [math.lgamma(shape) for shape in shapes]
        terms = (
            signs[term]
            * num_rows
            * (math.lgamma(value + shapes[term]) - log_gammas[term])
            for term, value, num_rows in histogram
        )
        return sum(terms) / num_products

    return BetaPrior(*map(math.exp, _maximize_by_pattern_search(mean_log_likelihood)))


def _maximize_by_pattern_search(
    objective: Callable[[float, float], float],
) -> tuple[float, float]:
    """Maximize ``objective`` by searching in eight directions from the origin, halving the step when none improves it."""
    point, best_value, step = (0.0, 0.0), objective(0.0, 0.0), 1.0
    while step > 1e-4:
        neighbours = [
            (point[0] + dx * step, point[1] + dy * step)
            for dx, dy in product((-1, 0, 1), repeat=2)
            if dx or dy
        ]
        candidate_value, candidate = max(
            (objective(*p), p) for p in neighbours if max(map(abs, p)) <= LOG_LIMIT
        )
        if candidate_value > best_value + 1e-9:
            point, best_value = candidate, candidate_value
        else:
            step /= 2
    return point


def rank_by_smoothed_ctr(ad_totals: DataFrame) -> DataFrame:
    """Rank all products with at least one impression by smoothed CTR within each advertiser."""
    with_impressions = materialize(
        ad_totals.filter(F.col("impressions") > 0), "ad-totals"
    )
    prior = fit_prior(with_impressions)
    scored = with_impressions.select(*PRODUCT_KEY, "clicks", "impressions").withColumns(
        {
            "alpha": F.lit(prior.alpha),
            "beta": F.lit(prior.beta),
            "smoothed_ctr": prior.smoothed_rate(),
        }
    )
    return number_within(scored, ["advertiser_id"], ranking_order("smoothed_ctr"))


@query
def smoothed_top_ctr(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank all products by smoothed click-through rate, which reduces noise for those with few impressions."""
    tables = Tables(spark, data_dir)
    return rank_by_smoothed_ctr(
        product_totals(ad_events(tables.ads), tables.advertisers, run_date)
    )
