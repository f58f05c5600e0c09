"""Advertiser segmentation by day-of-week traffic distribution."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.catalog import query
from shelfrank.operators.events import filter_valid_events, view_events
from shelfrank.operators.filters import filter_active_advertisers
from shelfrank.session import map_concurrently
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources.tables import Tables
from shelfrank.sources.workspace import materialize

NUM_SEGMENTS = 4
WEEKDAYS = range(7)
# k-means can converge to a poor local optimum, especially with single-view advertisers, so try several seeds.
NUM_RESTARTS = 4


def weekday_profiles(events: DataFrame) -> DataFrame:
    """Return each advertiser's total ``views`` and its ``profile``, the share of views per day from Monday to Sunday."""
    shares = [
        F.count_if(F.weekday("date") == weekday) / F.count("*") for weekday in WEEKDAYS
    ]
    return events.groupBy("advertiser_id").agg(
        F.count("*").alias("views"), F.array(*shares).alias("profile")
    )


def segment(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster profiles with k-means and return each one's ``segment`` and ``distance`` to the segment centroid."""
    profiles = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select(
            "advertiser_id",
            "views",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("distance"),
        )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=5, maxIter=100, predictionCol="cluster"
        ).fit(profiles)

    best_model = min(
        map_concurrently(profiles.sparkSession, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    predictions = best_model.transform(profiles)
    means = predictions.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("profile")[weekday]) for weekday in WEEKDAYS])
    )
    cluster_ids, centroids = zip(*sorted(means.collect()))

    segment_id = (
        F.array_position(F.lit(list(cluster_ids)), F.col("cluster")) - 1
    ).cast("int")
    centroid = F.get(F.lit(list(centroids)), "segment")
    distance = F.sqrt(
        sum(
            (F.col("profile")[weekday] - centroid[weekday]) ** 2 for weekday in WEEKDAYS
        )
    )
    return predictions.withColumn("segment", segment_id).select(
        "advertiser_id", "views", "segment", distance.alias("distance")
    )


@query
def advertiser_segments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Segment advertisers by their day-of-week view distribution, to help schedule ranking refreshes."""
    tables = Tables(spark, data_dir)
    return segment(
        filter_active_advertisers(
            weekday_profiles(filter_valid_events(view_events(tables.views), run_date)),
            tables.advertisers,
        )
    )
