"""Test that every query with a SQL definition returns the same rows as that SQL."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.catalog import all_queries, sql_definition
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    physical_plan,
    collect_sorted,
    session_with,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture(scope="module", autouse=True)
def guarded_writes():
    """Check every DataFrame a query writes for unscalable operators, as is done for the one it returns."""

    def add_plan_check(write):
        def checked_write(writer, *args, **kwargs):
            assert not UNSCALABLE_OPERATORS.search(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return checked_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "jdbc"):
            patch.setattr(
                DataFrameWriter, name, add_plan_check(getattr(DataFrameWriter, name))
            )
        yield


def assert_query_matches_definition(spark, folder: str, name: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, sql_definition(QUERIES[name]), folder)
    assert not UNSCALABLE_OPERATORS.search(physical_plan(result_df))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_tables(spark, data_dir, run_case, name):
    run_case(lambda name: assert_query_matches_definition(spark, data_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_in_non_default_time_zone(
    spark, odd_dir, run_case, name
):
    conf_overrides = {**NO_BROADCAST, "spark.sql.session.timeZone": "Pacific/Chatham"}
    run_case(
        lambda name: assert_query_matches_definition(
            session_with(spark, conf_overrides), odd_dir, name
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, run_case, name):
    def check_query(name: str) -> None:
        if name in QUERIES_WITH_SQL:
            assert_query_matches_definition(spark, empty_dir, name)
        else:
            assert collect_sorted(QUERIES[name](spark, empty_dir)) == []

    run_case(check_query)
