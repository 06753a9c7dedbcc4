"""Job output: multiple datasets committed together through a manifest.

A job never modifies its source. It writes changed data to its own directory, followed by a manifest that
also references the source's unchanged files. The directory can be the next job's source only once
the manifest marks it complete. An interrupted job can safely be rerun.
"""

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from claimloom.sources.files import SharedPath
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import new_scratch_folder
from claimloom.sources.splitting import ClaimSplitter
from claimloom.sources.tables import ID_SOURCE_EXPRS, MANIFEST_FILENAME, Tables

_MAX_CONCURRENT_WRITES = 8

_log = logging.getLogger(__name__)


class JobOutput:
    """Context manager that writes a job's datasets concurrently.

    Args:
        source: The job's input tables.
        folder: Output directory, either new or previously written by a job. If None, a new directory
            is created under the cluster's checkpoint directory.
        job: The job name recorded in the manifest.
    """

    def __init__(self, source: Tables, folder: str | None, job: str):
        self._spark = source.spark
        self.tables = source
        self._job = job
        self.folder = SharedPath(
            self._spark, str(folder or new_scratch_folder(self._spark, job))
        ).uri()
        self._datasets = dict(source.paths)
        self._writes: dict[str, tuple[Future, DataFrame, str]] = {}
        self._taken_out: set[str] = set()

    def __enter__(self) -> Self:
        self._check_folder()
        self._write_manifest(complete=False)
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_WRITES)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is not None:
            return
        if self._taken_out:
            raise RuntimeError(
                f"{self._job} took rows out of {sorted(self._taken_out)} and did not put them back"
            )
        for future, _df, _format in self._writes.values():
            future.result()
        unscanned_paths = {table: self._unsearched(table) for table in ID_SOURCE_EXPRS}
        self._write_manifest(
            complete=True,
            datasets=self._datasets,
            highest_ids=self.tables.highest_ids,
            unsearched=unscanned_paths,
        )
        _log.info("%s is complete in %s", self._job, self.folder)

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Write a dataset asynchronously, replacing any existing dataset with the same name."""
        path = f"{self.folder}/{name}.{file_format}"
        writer = (
            df.write.format(file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        self._writes[name] = (self._start(writer.save, path), df, file_format)
        self._datasets[name] = [path]

    def extend(self, name: str, df: DataFrame) -> None:
        """Append rows to a table asynchronously, without copying the source's files."""
        self.replace(name, df)
        if name in self.tables:
            self._datasets[name] = self.tables.paths[name] + self._datasets[name]

    def take_out(self, claims: DataFrame, *tables: str) -> list[DataFrame]:
        """Start a copy-on-write update and return each table's rows for the given claims.

        Only files with matching rows are rewritten; the manifest references the rest. Unmatched rows in the
        rewritten files are copied in the background. The job must then ``put_back`` each table's updated rows.
        """
        splitter, matched_dfs = ClaimSplitter(claims), []
        files_by_table = splitter.files_holding(
            {table: self.tables[table] for table in tables if table in self.tables}
        )
        for table in tables:
            files = files_by_table.get(table, set())
            df = self.tables.read(table, sorted(files))
            _matched_df, unmatched_df = splitter.split(df)
            self.replace(table, unmatched_df)
            self._datasets[table] = (
                self.tables.paths_without(table, files) + self._datasets[table]
            )
            self._taken_out.add(table)
            matched_dfs.append(splitter.pick(df))
        return matched_dfs

    def put_back(self, table: str, df: DataFrame) -> None:
        """Finish a copy-on-write update by appending all versions of the rows returned by ``take_out``."""
        self._taken_out.remove(table)
        copy_future, unmatched_df, file_format = self._writes[table]
        writer = conform_to_schema(df, table).write.format(file_format).mode("append")

        def append_after_copy(path: str) -> None:
            copy_future.result()
            writer.save(path)

        self._writes[table] = (
            self._start(append_after_copy, self._datasets[table][-1]),
            unmatched_df,
            file_format,
        )

    def read(self, name: str) -> DataFrame:
        """Wait for a dataset's write to finish and read back the rows written by this job."""
        future, df, file_format = self._writes[name]
        future.result()
        reader = self._spark.read.schema(df.schema).options(
            mode="FAILFAST", maxStringLen=2**31 - 1
        )
        return reader.format(file_format).load(self._datasets[name][-1])

    def _unsearched(self, table: str) -> list[str]:
        """Return the table's new and unscanned paths, which may contain IDs above the known maximum."""
        prefixes = tuple(
            f"{path}/" for path in (*self.tables.unsearched.get(table, ()), self.folder)
        )
        return [
            path for path in self._datasets[table] if f"{path}/".startswith(prefixes)
        ]

    def _start(self, save: Callable[[str], None], path: str) -> Future:
        return self._pool.submit(inheritable_thread_target(self._spark)(save), path)

    def _check_folder(self) -> None:
        if any(
            path.startswith(f"{self.folder}/")
            for paths in self.tables.paths.values()
            for path in paths
        ):
            raise ValueError(
                f"the output folder {self.folder} holds tables that the job reads"
            )
        is_job_output = SharedPath(
            self._spark, f"{self.folder}/{MANIFEST_FILENAME}"
        ).exists()
        if not is_job_output and not SharedPath(self._spark, self.folder).is_unused():
            raise ValueError(
                f"the output folder {self.folder} holds files that no job wrote"
            )

    def _write_manifest(self, **content: object) -> None:
        manifest = json.dumps({"job": self._job, **content}, indent=1)
        SharedPath(self._spark, f"{self.folder}/{MANIFEST_FILENAME}").write_text(
            manifest
        )


def publish(
    source: Tables,
    folder: str | None,
    name: str,
    df: DataFrame,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a single dataset as a job's output and read it back."""
    with JobOutput(source, folder, name) as output:
        output.replace(name, df, file_format)
    return output.read(name)
