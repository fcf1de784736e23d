"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliograph.session import get_session
from foliograph.sources.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        {
            # Use all cores and allow two attempts per task.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over a realistic dataset and an edge-case dataset with nulls and collisions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffled_bytes(spark, configure) -> Callable[[Callable], int]:
    """Disable automatic broadcast joins and return a function that measures an action's shuffle write size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    local_dirs = list(map(Path, local_dirs))

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure(action: Callable) -> int:
        baseline, observed = get_file_sizes(), {}
        # Spark may clean up a finished job's shuffle files at any time, so poll while the action runs.
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while wait([future], timeout=0.25).not_done:
                observed |= get_file_sizes()
        future.result()
        return sum(
            size
            for file, size in (observed | get_file_sizes()).items()
            if file not in baseline
        )

    return measure
