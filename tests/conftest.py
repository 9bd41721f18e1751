"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from gistmill.session import build_session
from gistmill.sources import scratch
from tests.comparison import get_physical_plan
from tests.odd_tables import generate_edge_case_tables
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", options)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to force the code paths used on a large cluster."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def shuffle_keys(monkeypatch) -> list[tuple[str, ...]]:
    """Record the hash partitioning keys of every shuffle planned for an intermediate table during one test."""
    keys = []

    def record_shuffle_keys(write: Callable) -> Callable:
        def wrapper(df: DataFrame, *args) -> DataFrame:
            for columns in re.findall(
                r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df)
            ):
                keys.append(tuple(re.findall(r"(\w+)#", columns)))
            return write(df, *args)

        return wrapper

    for name in ("_write", "_write_buckets"):
        monkeypatch.setattr(scratch, name, record_shuffle_keys(getattr(scratch, name)))
    return keys


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "empty"])
def small_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
