"""Test correctness and partition balance when one hot key accounts for a third of the rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.models import MODELS, TOP_PRODUCTS
from shelfrank.operators.differences import subtract_rows
from shelfrank.operators.history import latest_rows
from shelfrank.operators.joins import skew_join, salted_semi_join
from shelfrank.operators.numbering import (
    replicate_rows,
    with_global_row_number,
    number_within,
    top_k,
)
from shelfrank.operators.ranking import rank, rank_for_dates
from shelfrank.settings import DEFAULT_RUN_DATE, FIRST_RUN_DATE, run_dates
from shelfrank.sources.tables import Tables
from tests.support import NO_BROADCAST, final_plan, collect_sorted, session_with

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcast joins disabled and low AQE thresholds to simulate cluster-scale data."""
    return session_with(
        spark,
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        },
    )


@pytest.fixture(scope="module")
def skewed(cluster):
    row_id = F.col("id")
    return cluster.range(NUM_ROWS, numPartitions=8).select(
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 50 != 1, (row_id % 500).cast("string"))
        .alias("advertiser_id"),
        F.md5(row_id.cast("string")).alias("product_id"),
        (row_id % 2).alias("views"),
        F.lit(date(2024, 12, 1)).alias("date"),
    )


def max_partition_size(df) -> int:
    """Return the row count of the largest partition.

    Collects the full result because a count would prune columns, and Spark sizes partitions by bytes.
    """
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(Counter(partition_ids.to_pylist()).values())


def test_latest_rows_uses_skew_join_even_when_regrouped_by_join_key(skewed):
    regrouped_df = (
        latest_rows(skewed).groupBy("advertiser_id", "date").agg(F.max("product_id"))
    )
    assert "skew=true" in final_plan(regrouped_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        skew_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_semi_join_is_salted_when_lookup_cannot_be_broadcast(cluster, skewed):
    lookup_df = cluster.createDataFrame(
        [("hot",), ("hot",), ("7",), (None,)], "advertiser_id string"
    )
    df = skewed.withColumns(
        {"page.url": F.lit("/"), "tags": F.create_map(F.lit("a"), F.lit(1))}
    )
    matched_df = salted_semi_join(df, lookup_df, "advertiser_id")
    assert matched_df.columns == df.columns and "Broadcast" not in final_plan(
        matched_df
    )
    assert (
        matched_df.count()
        == skewed.filter(F.col("advertiser_id").isin("hot", "7")).count()
    )
    assert max_partition_size(matched_df) < NUM_ROWS / 12


def test_salting_distributes_duplicate_rows_across_partitions(cluster):
    duplicates_df = cluster.range(NUM_ROWS, numPartitions=64).select(
        F.when(F.col("id") >= 0, "hot").alias("advertiser_id")
    )
    assert (
        max_partition_size(
            salted_semi_join(duplicates_df, duplicates_df.distinct(), "advertiser_id")
        )
        < NUM_ROWS / 3
    )


def test_number_within_splits_large_groups_and_matches_window_row_number(skewed):
    order_by = [F.desc("views"), "product_id"]
    numbered_df = number_within(skewed, ["advertiser_id"], order_by, task_rows=1000)
    expected_df = skewed.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("advertiser_id").orderBy(*order_by)),
    )
    assert numbered_df.dtypes == expected_df.dtypes and collect_sorted(
        numbered_df
    ) == collect_sorted(expected_df)
    assert max_partition_size(numbered_df) < NUM_ROWS / 12


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    numbered_df = with_global_row_number(skewed, ["product_id"], "line")
    result = numbered_df.toArrow()
    assert result["line"].to_pylist() == list(range(1, NUM_ROWS + 1))
    assert result["product_id"].to_pylist() == sorted(result["product_id"].to_pylist())
    assert max_partition_size(numbered_df) < NUM_ROWS / 12


def test_top_k_returns_k_rows_above_window_group_limit_threshold(skewed):
    assert (
        top_k(skewed, ["advertiser_id"], ["product_id"], 1500)
        .filter("advertiser_id = 'hot'")
        .count()
        == 1500
    )


def test_replicate_rows_distributes_large_counts_across_partitions(cluster):
    sizes_df = cluster.createDataFrame(
        [("hot", 20_001), ("one", 1), ("none", 0)], "key string, size long"
    )
    replicated_df = replicate_rows(
        sizes_df, F.col("size"), "place", task_rows=500
    ).drop("size")
    assert collect_sorted(replicated_df) == [
        ("hot", position) for position in range(1, 20_002)
    ] + [("one", 1)]
    assert max_partition_size(replicated_df) < 5000


def test_subtract_rows_handles_duplicates_and_nulls(spark):
    left_df, right_df = (
        spark.createDataFrame([(key,) for key in keys], "key string")
        for keys in ([*"aaab", None, None], [*"abbc", None])
    )
    assert collect_sorted(subtract_rows(left_df, right_df)) == [(None,), ("a",), ("a",)]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.name)
def test_rankings_scan_log_once_and_apply_partial_top_k_before_shuffle(
    spark, odd_dir, model
):
    tables = Tables(
        session_with(spark, {"spark.sql.maxMetadataStringLength": "1000"}), odd_dir
    )
    single_date_df = rank(
        model, tables[model.log], tables.advertisers, DEFAULT_RUN_DATE
    )
    all_dates_df = rank_for_dates(
        model,
        tables[model.log],
        tables.advertisers,
        run_dates(FIRST_RUN_DATE, DEFAULT_RUN_DATE),
    )
    for plan, expected_shuffles in (
        (final_plan(single_date_df), 2),
        (final_plan(all_dates_df), 3),
    ):
        assert (
            plan.count(f"{model.log}.parquet") == 1
            and plan.count("Exchange hashpartitioning") == expected_shuffles
        )
        assert (
            f"LessThanOrEqual(date,{DEFAULT_RUN_DATE})" in plan
            and "row_number(), 20, Partial" in plan
        )
        assert "received_at" not in plan and "Python" not in plan


def test_large_backfill_prunes_totals_below_top_k_threshold_in_one_scan(spark, odd_dir):
    def backfill(session):
        tables = Tables(session, odd_dir)
        return rank_for_dates(
            TOP_PRODUCTS,
            tables.views,
            tables.advertisers,
            run_dates(FIRST_RUN_DATE, DEFAULT_RUN_DATE),
        )

    pruned_df = backfill(
        session_with(
            spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}
        )
    )
    plan = final_plan(pruned_df)
    assert (
        "bar#" in plan
        and plan.count("product_views.parquet") == 1
        and collect_sorted(pruned_df) == collect_sorted(backfill(spark))
    )
