"""Ranking tables stored in a relational database and accessed over JDBC."""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.differences import find_new_rows
from shelfrank.schemas import (
    COUNT,
    DAY,
    RANKING_KEY,
    RATIO,
    TEXT,
    conform_to_schema,
    create_empty_df,
)

Result = TypeVar("Result")

# SQLSTATE codes that Derby and PostgreSQL return when an object already exists.
ALREADY_EXISTS_SQL_STATES = {"X0Y32", "X0Y68", "42P07", "23505"}
# SQLSTATE class for deadlocks and lock timeouts.
ROLLBACK_SQL_STATE_CLASS = "40"
MAX_LOCK_ATTEMPTS = 10
# Derby times out after waiting one minute for a lock, whereas PostgreSQL waits indefinitely.
LOCK_TIMEOUT_SQL_STATE = "40XL1"

# Databases may ignore case or trailing spaces in string comparisons, so keys are compared by digest.
# As a generated column, it applies to every writer. Derby loads the MD5 function from Spark's classpath.
KEY_DIGEST = '"key_digest" CHAR(64) NOT NULL GENERATED ALWAYS AS (MD5("advertiser_id") || MD5("product_id"))'
DERBY_MD5 = (
    "CREATE FUNCTION MD5(content VARCHAR(32672)) RETURNS CHAR(32) LANGUAGE JAVA PARAMETER STYLE JAVA "
    "DETERMINISTIC NO SQL EXTERNAL NAME 'org.apache.commons.codec.digest.DigestUtils.md5Hex'"
)
PRIMARY_KEY = ("advertiser_id", "date", "key_digest")
COLUMN_TYPES = {COUNT: "BIGINT", RATIO: "DOUBLE PRECISION", DAY: "DATE NOT NULL"}


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings.

    ``properties`` holds JDBC properties such as the user and password, and is never printed.
    ``text_type`` is the SQL type of ID columns in tables created by a load. ``connections``
    is the number of tasks that read or write a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "VARCHAR(32672)"
    connections: int = 8

    @classmethod
    def embedded(cls) -> "Database":
        """Return settings for a new in-memory Derby database. It is process-local, so use it only in local mode."""
        return cls(f"jdbc:derby:memory:rankings_{uuid4().hex};create=true")

    @property
    def is_derby(self) -> bool:
        """Whether to use the Derby SQL dialect rather than PostgreSQL's."""
        return self.url.startswith("jdbc:derby:")


@dataclass(frozen=True)
class DatabaseTable:
    """Published rankings in the database table ``name``. The database resolves conflicts between concurrent loads."""

    spark: SparkSession
    database: Database
    name: str
    schema: StructType

    def create(self) -> None:
        """Create the table if it does not exist, with a primary key and indexes on advertiser and date."""
        if self.database.is_derby:
            self._create(DERBY_MD5)
        self._create(
            f"CREATE TABLE {self.name} ({self._column_definitions()}, PRIMARY KEY ({_format_column_list(PRIMARY_KEY)}))",
            f'CREATE INDEX {self.name}_by_date ON {self.name} ("date")',
        )

    def dates(self) -> list[date]:
        """Return the sorted distinct dates in the table."""
        dates_df = self._scan(
            f'(SELECT DISTINCT "date" FROM {self.name}) AS stored_dates'
        )
        return sorted(
            {
                row[0]
                for row in _retry_on_lock_conflict(
                    lambda: dates_df.select(F.col("date").cast("date")).collect()
                )
            }
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``dates`` (default: all dates) in parallel across all connections.

        Each date is a separate indexed query. With fewer dates than connections, each date is
        further bucketed by taking a modulo of the count column, since standard SQL has no hash function.
        """
        dates = self.dates() if dates is None else sorted(set(dates))
        if not dates:
            return create_empty_df(self.spark, self.schema)
        num_buckets = math.ceil(self.database.connections / len(dates))
        count_column = next(
            column.name for column in self.schema if column.dataType == COUNT
        )
        predicates = [
            f"""{_build_date_predicate([day])} AND MOD(ABS(COALESCE("{count_column}", 0)), {num_buckets}) = {bucket}"""
            for day in dates
            for bucket in range(num_buckets)
        ]
        return conform_to_schema(
            self._scan(self.name, predicates).coalesce(self.database.connections),
            self.schema,
        )

    def insert_absent(self, df: DataFrame, dates: Collection[date]) -> None:
        """Atomically insert the rows of ``df`` for ``dates`` whose keys are not already in the table."""
        self.create()
        self._load(
            find_new_rows(self._of_dates(df, dates), self.read(dates), RANKING_KEY)
        )

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite ``dates`` with the matching rows of ``df`` in one transaction. Other dates are unchanged."""
        self.create()
        self._load(
            self._of_dates(df, dates),
            f"DELETE FROM {self.name} WHERE {_build_date_predicate(dates)}",
        )

    def _load(self, df: DataFrame, *pre_statements: str) -> None:
        """Write ``df`` to a staging table, then lock the target, run ``pre_statements`` and insert the staged rows.

        A retried task can write duplicates to the staging table, and a concurrent load may already
        have inserted some of the keys. The single INSERT statement filters out both cases.
        """
        # An externally created table may lack the digest column, in which case IDs are compared using its collation.
        key_columns = (
            PRIMARY_KEY
            if "key_digest" in self._scan(self.name).columns
            else RANKING_KEY
        )
        join_condition = " AND ".join(
            f'stored."{name}" = staged."{name}"' for name in key_columns
        )
        columns = _format_column_list(self.schema.names)
        staging_table = f"{self.name}_load_{uuid4().hex[:16]}"
        self._execute(f"CREATE TABLE {staging_table} ({self._column_definitions()})")
        try:
            _retry_on_lock_conflict(lambda: self._write(df, staging_table))
            self._execute(
                f"LOCK TABLE {self.name} IN EXCLUSIVE MODE",
                *pre_statements,
                f"INSERT INTO {self.name} ({columns}) "
                f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) AS staged "
                f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} AS stored WHERE {join_condition})",
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _of_dates(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        return conform_to_schema(df, self.schema).filter(
            F.col("date").isin(list(dates))
        )

    def _column_definitions(self) -> str:
        sql_types = {**COLUMN_TYPES, TEXT: f"{self.database.text_type} NOT NULL"}
        digest_ddl = KEY_DIGEST if self.database.is_derby else f"{KEY_DIGEST} STORED"
        return ", ".join(
            [
                *(
                    f'"{column.name}" {sql_types[column.dataType]}'
                    for column in self.schema
                ),
                digest_ddl,
            ]
        )

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": "10000", **self.database.properties}
        return self.spark.read.jdbc(
            self.database.url, table, predicates=predicates, properties=properties
        )

    def _write(self, df: DataFrame, table: str) -> None:
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.database.connections),
            **self.database.properties,
        }
        # Shuffle so that the connection limit does not reduce the parallelism of upstream stages.
        df.hint("rebalance").write.jdbc(self.database.url, table, "append", properties)

    def _create(self, *statements: str) -> None:
        try:
            self._execute(*statements)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in ALREADY_EXISTS_SQL_STATES:
                raise

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction, retrying on lock conflicts."""

        def run_transaction() -> None:
            with self._transaction() as connection:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)

        _retry_on_lock_conflict(run_transaction)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _retry_on_lock_conflict(operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying on deadlocks and lock timeouts.

    Larger loads hold their lock longer, so only deadlocks count toward the attempt limit; timeouts do not.
    """
    attempts_left = MAX_LOCK_ATTEMPTS
    while True:
        try:
            return operation()
        except Py4JJavaError as error:
            sql_states = _get_sql_states(error)
            if LOCK_TIMEOUT_SQL_STATE in sql_states:
                continue
            attempts_left -= 1
            if not attempts_left or not any(
                state.startswith(ROLLBACK_SQL_STATE_CLASS) for state in sql_states
            ):
                raise


def _get_sql_states(error: Py4JJavaError) -> set[str]:
    """Collect SQLSTATE codes from the whole exception chain, since both Derby and Spark wrap lock errors."""
    sql_states, cause = set(), error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            sql_states.add(cause.getSQLState())
        cause = cause.getCause()
    return sql_states - {None}


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _build_date_predicate(dates: Collection[date]) -> str:
    date_literals = ", ".join(f"'{day.isoformat()}'" for day in dates)
    return f'"date" IN ({date_literals})'
