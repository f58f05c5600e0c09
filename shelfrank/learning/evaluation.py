"""Model evaluation on the held-out test week."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.sources import folders

logger = logging.getLogger(__name__)


def report_losses(
    predictions_df: DataFrame, output_dir: str, **losses: Column
) -> dict[str, float]:
    """Sum each named loss over ``predictions``, log the sums and write them to ``evaluation.json``."""
    agg_exprs = [
        F.coalesce(F.sum(loss), F.lit(0.0)).alias(name) for name, loss in losses.items()
    ]
    metrics = (
        predictions_df.agg(F.count("*").alias("rows"), *agg_exprs).first().asDict()
    )
    folders.write_line(
        predictions_df.sparkSession,
        f"{output_dir}/evaluation.json",
        json.dumps(metrics),
    )
    logger.info("Losses on the test week: %s", metrics)
    return metrics
