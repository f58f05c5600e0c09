"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import date

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.schemas import PRODUCT_KEY, TABLE_SCHEMAS
from shelfrank.settings import DEFAULT_RUN_DATE
from shelfrank.sources import folders
from shelfrank.sources.workspace import get_shared_folder
from tests.sample_data import to_arrow_table

# Disable automatic broadcast joins so Spark plans joins as if both sides were large.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of table ``name``. Omitted trailing columns are null."""
    return spark.createDataFrame(to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so that rounding errors do not determine the order."""

    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [*exact_keys, tuple(value for value in row if isinstance(value, float))]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a relative float tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as DuckDB returns for ``sql``."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(
        collect_sorted(result),
        zip(*(column.to_pylist() for column in expected.columns)),
    )


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without running the query."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df)


def session_with(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with config overrides, leaving the shared session unchanged."""
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session


def read_eligible_rows(
    data_dir: str, log: str, last_day: date = DEFAULT_RUN_DATE
) -> pd.DataFrame:
    """Read log rows eligible for ranking through ``last_day``, adding ``age`` in days before the default run date."""
    return (
        connect(data_dir)
        .sql(
            f"""SELECT *, DATE '{DEFAULT_RUN_DATE}' - date AS age FROM {log}
            WHERE advertiser_id IN (FROM advertiser_ids) AND product_id IS NOT NULL AND date <= DATE '{last_day}'"""
        )
        .df()
    )


def count_ad_events(ads: pd.DataFrame) -> pd.DataFrame:
    """Count clicks and impressions per advertiser and product, excluding pairs with no impressions."""
    flagged = ads.assign(
        clicks=ads.type == "click", impressions=ads.type == "impression"
    )
    return (
        flagged.groupby(PRODUCT_KEY)[["clicks", "impressions"]]
        .sum()
        .query("impressions > 0")
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """List the entries in the session's scratch directory."""
    return set(folders.list_folder(spark, get_shared_folder(spark)))
