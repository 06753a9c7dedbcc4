"""Materialization of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the cluster's checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_checkpoint_root(spark)}/claimloom-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory, kept until application exit by default, and read it back.

    This truncates the lineage like ``checkpoint()``, but allows column pruning in downstream steps
    and lets Spark plan their joins from the actual file sizes.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "stage")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    if (scoped_paths := _temp_paths.get()) is None:
        SharedPath(spark, path).discard_at_exit()
    else:
        scoped_paths.append(SharedPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, so that long runs do not accumulate it."""
    scoped_paths = []
    token = _temp_paths.set(scoped_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in scoped_paths:
            path.discard()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps and their Spark jobs concurrently, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    """Return a fallback temp directory, only for local-mode sessions with no checkpoint directory."""
    return f"file:{tempfile.mkdtemp(prefix='claimloom-')}"
