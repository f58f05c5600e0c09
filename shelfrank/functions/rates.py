"""Click-through rate (CTR) expressions over the ``clicks`` and ``impressions`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def click_through_rate() -> Column:
    """Return unrounded clicks per impression. The result can exceed 1 and is null if there are no impressions."""
    return F.try_divide("clicks", "impressions")


def capped_clicks() -> Column:
    """Cap clicks at the impression count, as required by a binomial model."""
    return F.least("clicks", "impressions")


def wilson_lower_bound(z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval for the CTR, without continuity correction."""
    trials = F.col("impressions").cast("double")
    rate = capped_clicks() / trials
    margin = z * F.sqrt(rate * (1 - rate) / trials + z * z / (4 * trials * trials))
    return (rate + z * z / (2 * trials) - margin) / (1 + z * z / trials)


def log_loss(probability: Column) -> Column:
    """Return the log loss of the predicted click ``probability``, summed over a row's impressions."""
    return -(
        capped_clicks() * F.log(probability)
        + (F.col("impressions") - capped_clicks()) * F.log1p(-probability)
    )
