"""Cached job runs for tests. Jobs run concurrently, since small jobs spend most of their time in query planning."""

import inspect
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from claimloom.catalog import JOBS
from claimloom.operators.core.grouping import MAX_GROUP_SETTING
from tests.support.tables import Rows, collect_rows


class JobRun(NamedTuple):
    rows: Rows
    source: str
    output: str


def make_small_task_session(spark: SparkSession, max_rows: int) -> SparkSession:
    """Create a session that treats groups above `max_rows` as oversized and disables AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_SETTING, str(max_rows))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


class JobRunCache:
    """Caches each job run so that multiple tests can inspect its result and written output."""

    def __init__(
        self,
        spark: SparkSession,
        tmp_path_factory: pytest.TempPathFactory,
        pool: ThreadPoolExecutor,
    ):
        self._spark = spark
        self._folders = tmp_path_factory
        self._pool = pool
        self._started: dict[tuple, Future] = {}

    def __call__(
        self, name: str, source: str, max_rows: int | None = None, **parameters: object
    ) -> JobRun:
        return self.start(name, source, max_rows, **parameters).result()

    def start(
        self, name: str, source: str, max_rows: int | None = None, **parameters: object
    ) -> Future:
        key = (name, source, max_rows, repr(parameters))
        if key not in self._started:
            spark = (
                self._spark
                if max_rows is None
                else make_small_task_session(self._spark, max_rows)
            )
            output = str(self._folders.mktemp(name))
            if "output" in inspect.signature(JOBS[name]).parameters:
                parameters["output"] = output
            self._started[key] = self._pool.submit(
                lambda: JobRun(
                    collect_rows(JOBS[name](spark, source, **parameters)),
                    source,
                    output,
                )
            )
        return self._started[key]

    def start_all(
        self, names: Iterable[str], source: str, max_rows: int | None = None
    ) -> None:
        for name in names:
            self.start(name, source, max_rows)
