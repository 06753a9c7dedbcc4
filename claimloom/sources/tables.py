"""Job input: a directory of ``<table>.parquet`` datasets, or the output directory of an upstream job."""

import copy
import json
from collections.abc import Collection, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import aliased_exprs
from claimloom.sources.files import SharedPath, path_of
from claimloom.sources.schemas import TABLES, get_schema_ddl

MANIFEST_FILENAME = "_manifest.json"

# Lookup tables up to this size on disk are broadcast.
MAX_LOOKUP_BYTES = 8 * 1024 * 1024

# For each table, SQL expressions for its own ids and its foreign keys. Dangling foreign keys are included so
# that a new claim cannot reuse a missing claim's id and inherit its orphaned lines.
ID_SOURCE_EXPRS = {
    "claims": {"claims": "greatest(claim_id, legacy_id, restored_from_id)"},
    "claim_lines": {
        "claims": "claim_id",
        "claim_lines": "greatest(line_id, legacy_id)",
    },
    "claim_ledger": {"claims": "claim_id", "claim_ledger": "ledger_id"},
}


class Tables:
    """Reads datasets by name, using the declared schema for tables and the stored schema for other job outputs.

    Attributes:
        paths: The files and directories that make up each dataset.
        highest_ids: The maximum id per table found by this job or an upstream one.
        unsearched: The paths that have not yet been scanned for maximum ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        manifest = _read_manifest(spark, SharedPath(spark, str(folder)).uri())
        self.paths: dict[str, list[str]] = manifest["datasets"]
        self.highest_ids: dict[str, int] = manifest.get(
            "highest_ids", dict.fromkeys(ID_SOURCE_EXPRS, 0)
        )
        self.unsearched = manifest.get(
            "unsearched", {table: self.paths[table] for table in ID_SOURCE_EXPRS}
        )
        self._frames: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self.read(table, self.paths[table])
        return self._frames[table]

    def __contains__(self, table: str) -> bool:
        return (
            table in self.paths
            and SharedPath(self.spark, self.paths[table][0]).exists()
        )

    def read(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read the table's rows from the given paths."""
        if table in TABLES:
            return self.spark.read.schema(get_schema_ddl(table)).parquet(*paths)
        return self.spark.read.load(list(paths), paths[0].rpartition(".")[2])

    def current(self, table: str) -> DataFrame:
        """Return the current rows of a versioned table."""
        return self[table].where(IS_CURRENT)

    def lookup(self, table: str) -> DataFrame:
        """Return a lookup table, with a broadcast hint if it is small on disk. Larger ones use a shuffle join."""
        return (
            F.broadcast(self[table])
            if self.size(table) <= MAX_LOOKUP_BYTES
            else self[table]
        )

    def size(self, table: str) -> int:
        """Return the total size of the table's files in bytes."""
        if table not in self._sizes:
            self._sizes[table] = sum(
                SharedPath(self.spark, path).size() for path in self.paths[table]
            )
        return self._sizes[table]

    def with_rows(self, **overrides: DataFrame) -> Self:
        """Return a view with some tables overridden by materialized DataFrames. Maximum ids still cover all rows."""
        view = copy.copy(self)
        view.paths = self.paths | {
            table: list(map(path_of, df.inputFiles()))
            for table, df in overrides.items()
        }
        view._frames = self._frames | overrides
        view._sizes = {
            table: size for table, size in self._sizes.items() if table not in overrides
        }
        return view

    def paths_without(self, table: str, excluded_files: Collection[str]) -> list[str]:
        """Return the table's paths minus ``excluded_files``, expanding only the directories that contain one."""
        remaining_paths = []
        for path in self.paths[table] if table in self else []:
            if any(file.startswith(f"{path}/") for file in excluded_files):
                remaining_paths += sorted(
                    set(map(path_of, self.read(table, [path]).inputFiles())).difference(
                        excluded_files
                    )
                )
            elif path not in excluded_files:
                remaining_paths.append(path)
        return remaining_paths

    def highest_id(self, table: str) -> int:
        """Return the table's maximum id, including ids that are only referenced, or 0 if there is none.

        Files already scanned by an upstream job are skipped.
        """
        id_dfs = [
            self.read(source_table, existing_paths).select(
                *aliased_exprs(**ID_SOURCE_EXPRS[source_table])
            )
            for source_table, paths in self.unsearched.items()
            if (
                existing_paths := [
                    path for path in paths if SharedPath(self.spark, path).exists()
                ]
            )
        ]
        if id_dfs:
            all_ids = reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                id_dfs,
            )
            for name, max_id in zip(all_ids.columns, all_ids.groupBy().max().first()):
                self.highest_ids[name] = max(self.highest_ids[name], max_id or 0)
        self.unsearched.clear()
        return self.highest_ids[table]


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    manifest_file = SharedPath(spark, f"{folder}/{MANIFEST_FILENAME}")
    if not manifest_file.exists():
        return {"datasets": {table: [f"{folder}/{table}.parquet"] for table in TABLES}}
    manifest = json.loads(manifest_file.read_text() or "{}")
    if not manifest.get("complete"):
        raise ValueError(
            f"the job that writes {folder} has not finished; run it again first"
        )
    return manifest
