"""Shared fixtures for a local Spark session and generated test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tagatlas.session import build_session, settings_applied
from tagatlas.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables

_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # On tiny inputs the optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}
_TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", _LOCAL_SETTINGS)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_applied(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: salting, many partitions and no broadcasts."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def concurrently(request, spark):
    """Run ``check(session, name)`` concurrently for a test parametrized by ``name``.

    A single query on tiny tables leaves most cores idle, so the first case runs all selected cases
    in a thread pool, each in its own session. Every case then reports its own result.
    """

    def run(
        check: Callable[[SparkSession, str], None], settings: dict | None = None
    ) -> None:
        def run_in_new_session(name: str) -> None:
            with settings_applied(session := spark.newSession(), settings or {}):
                check(session, name)

        if _TEST_FUTURE_KEY not in request.node.stash:
            with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        name = item.callspec.params["name"]
                        item.stash[_TEST_FUTURE_KEY] = pool.submit(
                            run_in_new_session, name
                        )
        request.node.stash[_TEST_FUTURE_KEY].result()

    return run


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
