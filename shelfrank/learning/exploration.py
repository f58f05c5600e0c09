"""Daily rankings that reserve exploration slots for products with few impressions.

Ranking by CTR creates a feedback loop: an unranked product gets no impressions, and without
impressions it cannot be ranked. Here most slots go to proven products, ordered by smoothed
CTR. The rest go to low-impression products by Thompson sampling: each product's CTR is sampled
from its posterior, so any of them can be selected and promising ones are selected more often.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.functions.rates import capped_clicks
from shelfrank.learning.smoothing import BetaPrior, fit_prior
from shelfrank.operators.cumulative import totals_at_every_step
from shelfrank.operators.events import union_events, product_totals
from shelfrank.operators.numbering import ranking_order, top_k
from shelfrank.schemas import PRODUCT_KEY, RANKING_KEY
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE, LIST_LENGTH, run_dates
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

# Minimum impressions for a product to be classified as proven.
MIN_PROVEN_IMPRESSIONS = 30
# Every fourth slot in a ranking is reserved for exploration.
EXPLORE_EVERY = 4


def rank_with_exploration(
    events_df: DataFrame,
    advertisers_df: DataFrame,
    start_date: date,
    end_date: date,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products per active advertiser and date, assigning each a ``role`` of ``proven`` or ``exploring``.

    Any product viewed or advertised on or before a date is a candidate for that date. If one
    role runs out of candidates, the other fills its slots. No future data leaks into a ranking:
    the prior is fitted on events through ``start_date``.
    """
    step = F.greatest(F.datediff("date", F.lit(start_date)), F.lit(0)).alias("step")
    daily_totals_df = materialize(
        product_totals(events_df, advertisers_df, end_date, by=[step]), "daily-totals"
    )
    prior = fit_prior(daily_totals_df.filter(F.col("step") == 0))
    cumulative_df = totals_at_every_step(
        daily_totals_df, PRODUCT_KEY, len(run_dates(start_date, end_date))
    ).withColumn("date", F.date_add(F.lit(start_date), "step"))

    is_proven = F.col("impressions") >= MIN_PROVEN_IMPRESSIONS
    scored_df = cumulative_df.withColumns(
        {
            "role": F.when(is_proven, "proven").otherwise("exploring"),
            "expected_ctr": prior.smoothed_rate(),
            "merit": F.when(is_proven, prior.smoothed_rate()).otherwise(
                _sample_log_odds(prior)
            ),
        }
    )
    candidates_df = top_k(
        scored_df, ["advertiser_id", "date", "role"], ranking_order("merit"), k, "turn"
    )
    role_rank = F.col("turn")
    slot = F.when(
        is_proven, role_rank + F.floor((role_rank - 1) / (EXPLORE_EVERY - 1))
    ).otherwise(role_rank * EXPLORE_EVERY)
    rankings_df = top_k(candidates_df, ["advertiser_id", "date"], [slot], k)
    return rankings_df.select(
        "advertiser_id",
        "date",
        "rank",
        "product_id",
        "role",
        "clicks",
        "impressions",
        "expected_ctr",
    )


def _sample_log_odds(prior: BetaPrior) -> Column:
    """Sample from the normal approximation to the posterior of the CTR's log odds.

    The noise is derived from a hash of advertiser, product and date, so rankings vary by day
    but are deterministic across reruns and task retries.
    """
    alpha = capped_clicks() + prior.alpha
    beta = F.col("impressions") - capped_clicks() + prior.beta
    u1, u2 = (
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *RANKING_KEY), 11) + 0.5)
        / 2.0**53
        for seed in (1, 2)
    )
    standard_normal = F.sqrt(-2 * F.log(u1)) * F.cos(2 * F.pi() * u2)
    return F.log(alpha / beta) + standard_normal * F.sqrt(1 / alpha + 1 / beta)


@query
def exploring_recommendations(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build daily rankings of proven products with exploration slots that give low-impression products exposure."""
    tables = Tables(spark, data_dir)
    return rank_with_exploration(
        union_events(tables.ads, tables.views), tables.advertisers, first_date, run_date
    )
