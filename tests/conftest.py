from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from gridlapse import Datasets
from gridlapse.runtime import session_builder
from tests import sample_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving; results must not depend on the zone."""
    session = (
        session_builder("gridlapse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **sample_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def generated(spark, generated_dir) -> Datasets:
    return Datasets.from_tables(spark, generated_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Datasets:
    return Datasets.from_tables(spark, odd_dir)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
