"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from cartilha.schemas import INPUT_TABLE_SCHEMAS
from cartilha.session import build_session
from cartilha.sources.lakehouse import Lakehouse
from tests.awkward import RowGenerator
from tests.faults import WriteFaultInjector
from tests.support import add_rows

CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def outages(monkeypatch) -> WriteFaultInjector:
    return WriteFaultInjector(monkeypatch)


@pytest.fixture
def given(tmp_path) -> Callable[..., str]:
    """Provide a function that appends rows to this test's input tables and returns their directory."""
    return partial(add_rows, tmp_path / "inputs")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("awkward"), **RowGenerator(seed=1).tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return add_rows(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes) -> Callable[[Callable], None]:
    """Run a parametrized test's check concurrently for all selected cases and report the current case's outcome.

    Query planning dominates small Spark jobs, so this is several times faster than running cases sequentially.
    """

    def run_concurrently(check: Callable) -> None:
        if request.node.nodeid not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
                outcomes.update(
                    {
                        case.nodeid: pool.submit(check, **case.callspec.params)
                        for case in cases
                    }
                )
        outcomes[request.node.nodeid].result()

    return run_concurrently
