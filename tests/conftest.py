"""Shared Spark session and input table fixtures, plus concurrent test execution."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from dockhop.runtime import CHECKPOINT_DIR, session_builder
from tests import tables

pytest.register_assert_rewrite("tests.compare")

# Disable the JVM's optimising JIT compiler, which is not worth its cost for hundreds of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC"
)

# These fixtures modify or observe process-wide state, so tests that use them run serially.
EXCLUSIVE_FIXTURES = {"monkeypatch", "capsys", "foreign_jvm_zone", "lose_executor"}
_running_tests: dict[pytest.Item, Future] = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a zone with daylight saving, which no result may depend on."""
    return (
        session_builder("dockhop-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("odd"), **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("worked"), **tables.make_worked_example()
    )


@pytest.fixture(scope="session")
def data_dirs(small_dir, medium_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {
        "small": small_dir,
        "medium": medium_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module", autouse=True)
def side_by_side(request, tmp_path_factory):
    """Run a module's Spark tests in a thread pool, since jobs on tiny tables use few cores.

    Apart from ``tmp_path``, the fixtures of those tests must have module scope or wider.
    """

    def resolve_argument(item: pytest.Function, name: str):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name in params:
            return params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    pool = ThreadPoolExecutor(max_workers=6)
    for item in request.session.items:
        is_concurrent = "spark" in item.fixturenames and EXCLUSIVE_FIXTURES.isdisjoint(
            item.fixturenames
        )
        if item.module is request.module and is_concurrent:
            arg_names = inspect.signature(item.function).parameters
            _running_tests[item] = pool.submit(
                item.function, *(resolve_argument(item, name) for name in arg_names)
            )
    yield
    pool.shutdown(cancel_futures=True)
    _running_tests.clear()


def pytest_pyfunc_call(pyfuncitem):
    """Report a submitted test's result, or wait for all submitted tests before running any other."""
    if pyfuncitem in _running_tests:
        _running_tests[pyfuncitem].result()
        return True
    wait(_running_tests.values())
    return None
