"""Shared Spark session and test data directory fixtures."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from staylift.session import build_session
from tests import cohorts

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        # Use a time zone with DST to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    # Start in a temp directory so that workers cannot import the package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(options)
    yield session
    session.stop()


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name).absolute())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return cohorts.write_tables(
        tmp_path_factory.mktemp("odd"), cohorts.make_edge_case_tables()
    )
