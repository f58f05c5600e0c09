"""Size estimation and repartitioning helpers."""

from pyspark.sql import DataFrame


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size that Spark reckons for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def fits_one_split(rows: DataFrame) -> bool:
    """Whether the size that Spark reckons for ``rows`` is within ``spark.sql.files.maxPartitionBytes``."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions, for work that is expensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the partitions based on their byte size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
