"""Shared fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

import pytest

from spendwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import get_test_data_dir, large_table_paths


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run fastest with a small memory footprint and no C2 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield
