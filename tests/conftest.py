import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfrank.session import build_local_session
from shelfrank.sources.workspace import temporary_scratch
from tests.sample_data import make_edge_case_tables, write_tables

CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty("derby.system.home", str(warehouse_dir))
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the generated tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, duplicates, ties, boundary timestamps and unusual IDs."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def case_pool():
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_case(request, case_pool):
    """Return a runner that calls ``check`` with this test case's parameters and propagates any exception.

    Small Spark jobs mostly wait, so a test's first case submits all its selected cases to run concurrently.
    """
    pool, futures = case_pool

    def run(check) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        futures[request.node.nodeid].result()

    return run
