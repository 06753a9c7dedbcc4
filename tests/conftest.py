"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimloom.session import build_session
from tests.support.runs import JobRunCache
from tests.support.scramble import corrupt_tables
from tests.support.tables import read_tables, write_tables

_SPARK_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tests run thousands of tiny stages, whose generated code is not worth full JIT optimisation.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    # Fail any test that runs an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    # Results must not depend on the time zone, so use one with an unusual offset.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))
    }
    session = build_session("claimloom-tests", _SPARK_SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def scrambled(spark, sample, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("scrambled"),
        corrupt_tables(read_tables(sample), seed=1),
    )


@pytest.fixture(scope="session")
def run(spark, tmp_path_factory) -> Iterator[JobRunCache]:
    pool = ThreadPoolExecutor(4)
    yield JobRunCache(spark, tmp_path_factory, pool)
    pool.shutdown(cancel_futures=True)
