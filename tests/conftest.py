from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.settings import BROADCAST_ROWS, HOT_KEY_ROWS, start_session
from daybook.storage.warehouse import Warehouse
from tests.awkward import EdgeCaseDataGenerator, write_tables

pytest.register_assert_rewrite("tests.comparing")

_FUTURE_KEY = pytest.StashKey[Future]()
_SPARK_FIXTURES = {"spark", "cramped", "warehouse"}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="compare every query on every set of tables",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the awkward tables"
    )


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item: pytest.Function) -> set[str]:
    """Return the test's argument names, excluding directly parametrized ones."""
    fixture_defs = item._fixtureinfo.name2fixturedefs
    direct_params = {
        name for name in _get_parameters(item) if fixture_defs[name][-1].params is None
    }
    return set(inspect.signature(item.obj).parameters) - direct_params


def _can_run_in_thread(item: pytest.Function) -> bool:
    """Return whether a test can run in the thread pool.

    Small Spark jobs leave most cores idle, so Spark tests that use only supported fixtures run concurrently.
    """
    fixture_names = _get_fixture_names(item)
    other_fixtures = fixture_names - _SPARK_FIXTURES - {"tmp_path", "data_root"}
    fixtures_supported = all(
        name.endswith("_dir") and name not in _get_parameters(item)
        for name in other_fixtures
    )
    needs_main_thread = item.get_closest_marker("in_foreground") or hasattr(
        item.obj, "hypothesis"
    )
    return (
        bool(fixture_names & _SPARK_FIXTURES)
        and fixtures_supported
        and not needs_main_thread
    )


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run one test per directory first to submit that directory's background tests, and collect their results last."""
    items.sort(key=_can_run_in_thread)
    first_per_dir = {item.path.parent: item for item in reversed(items)}.values()
    items.sort(key=lambda item: item not in first_per_dir)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def threads(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def start_tests_aside(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> None:
    for item in request.session.items:
        if (
            item.path.parent == request.path.parent
            and _FUTURE_KEY not in item.stash
            and _can_run_in_thread(item)
        ):
            tmp_dir = tmp_path_factory.mktemp("aside")
            overrides = {
                "tmp_path": tmp_dir,
                "warehouse": Warehouse(
                    request.getfixturevalue("spark"), tmp_dir / "ware house"
                ),
            }
            fixtures = {
                name: overrides.get(name) or request.getfixturevalue(name)
                for name in _get_fixture_names(item)
            }
            item.stash[_FUTURE_KEY] = request.getfixturevalue("threads").submit(
                item.obj, **fixtures, **_get_parameters(item)
            )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by disabling broadcasts and lowering the hot-key threshold.

    It also uses a time zone with daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, "0")
    session.conf.set(HOT_KEY_ROWS.key, "15")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, pytestconfig: pytest.Config
) -> str:
    tables = EdgeCaseDataGenerator(pytestconfig.getoption("seed")).tables()
    return str(write_tables(tmp_path_factory.mktemp("awkward"), tables))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house")
