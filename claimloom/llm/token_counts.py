"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is converted to signed deltas: positive for the new counts of inserted or updated
documents, negative for the stored counts of updated or deleted ones. The new totals are the previous totals
plus the deltas. Only the batch's texts are tokenized, and deletes do not need the text.

Each batch writes its deltas and totals to a unique folder, then commits by writing an empty marker file named
after that folder. Replays of a committed batch are skipped, and output from failed attempts is never read.
Storage is append-only. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs
from claimloom.llm.frames import broadcast_if_small, limit_arrow_batch_size
from claimloom.llm.tokenization import Tokenizer
from claimloom.sources.files import SharedPath
from claimloom.sources.scratch import materialize

_GROUP_KEYS = ("source", "lang", "tokenizer")
_COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = "source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_bytes BIGINT, n_tokens BIGINT"
_DELTAS_SCHEMA = f"doc_id BIGINT, {_TOTALS_SCHEMA}"


class TokenRollup:
    """Token counts persisted in a folder on shared storage. New documents are counted with all ``tokenizers``."""

    def __init__(
        self, spark: SparkSession, folder: str, tokenizers: Sequence[Tokenizer]
    ):
        if not tokenizers:
            raise ValueError("at least one tokenizer is needed")
        self._spark = spark
        self._folder = str(folder)
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply a batch of changes unless its ID is already committed. Can be passed to ``foreachBatch``.

        An upsert replaces all stored counts for its document; deleting an unknown document is a no-op. Changes
        within a batch are deduplicated by ``doc_id``, keeping the highest ``revision`` and breaking ties in favour
        of deletes, then the longest text. A row with a null ID is an insert that cannot be changed later. Null
        sources and languages form their own groups. A null or empty text counts as a document with zero tokens,
        and long texts are not truncated. An empty batch leaves the totals unchanged.

        Args:
            changes: Rows with ``doc_id``, ``text``, ``lang``, ``source``, ``deleted`` (null means false) and
                ``revision`` (null sorts as the oldest).
            batch_id: Must be non-negative and greater than all previous batch IDs.

        Returns:
            True if the batch was applied, False if it was already committed.
        """
        commits = self._committed("commits")
        if batch_id in commits:
            return False
        if batch_id <= max(commits, default=-1):
            raise ValueError(
                f"batch {batch_id} is negative or older than the last one committed"
            )
        latest = materialize(self._count_latest(changes))
        added = latest.where("NOT deleted").selectExpr(
            "*", "1L AS n_docs", "inline(counts)"
        )
        removed = self._stored_for(latest).select(
            "doc_id",
            *_GROUP_KEYS,
            *aliased_exprs(**{name: f"-{name}" for name in _COUNT_COLUMNS}),
        )
        deltas = _sum_deltas(
            removed.unionByName(added.select(removed.columns)), "doc_id", *_GROUP_KEYS
        )

        attempt = _attempt_name(batch_id)
        deltas.sortWithinPartitions("doc_id").write.parquet(
            f"{self._folder}/deltas/{attempt}"
        )
        written_deltas = self._read("deltas", [attempt], _DELTAS_SCHEMA).drop("doc_id")
        _sum_deltas(
            self.totals().unionByName(written_deltas), *_GROUP_KEYS
        ).write.parquet(f"{self._folder}/totals/{attempt}")
        SharedPath(self._spark, f"{self._folder}/commits/{attempt}").write_text("")
        return True

    def totals(self, as_of_batch: int | None = None) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer``.

        Reads the latest totals unless ``as_of_batch`` is given.
        """
        attempts = [
            attempt
            for batch_id, attempt in self._committed("commits").items()
            if as_of_batch is None or batch_id <= as_of_batch
        ]
        return self._read("totals", attempts[-1:], _TOTALS_SCHEMA)

    def document_counts(self) -> DataFrame:
        """Return the current per-document counts, which sum to the totals."""
        return _sum_deltas(self._history(), "doc_id", *_GROUP_KEYS)

    def compact(self) -> None:
        """Snapshot the current counts so that later batches do not have to read the full delta history."""
        if commits := self._committed("commits"):
            attempt = _attempt_name(max(commits))
            self.document_counts().orderBy("doc_id").write.parquet(
                f"{self._folder}/deltas/{attempt}"
            )
            SharedPath(self._spark, f"{self._folder}/compactions/{attempt}").write_text(
                ""
            )

    def _count_latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per document with its counts. Tokenizes first to avoid shuffling the texts."""
        limit_arrow_batch_size(changes.sparkSession)
        is_deleted = F.col("deleted").eqNullSafe(True)
        text = F.when(~is_deleted, F.col("text"))
        token_counts = (
            F.struct(
                F.lit(version).alias("tokenizer"),
                tokenizer.count(text).alias("n_tokens"),
            )
            for version, tokenizer in self._tokenizers.items()
        )
        n_bytes = (
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
        )
        group_cols = aliased_exprs(source="string(source)", lang="string(lang)")
        change = F.struct(
            "revision",
            is_deleted.alias("deleted"),
            n_bytes,
            F.array(*token_counts).alias("counts"),
            *group_cols,
        )
        counted_changes = materialize(
            changes.select(F.col("doc_id").cast("long"), change.alias("change"))
        )
        latest = (
            counted_changes.where("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max("change").alias("change"))
        )
        return latest.unionByName(counted_changes.where("doc_id IS NULL")).select(
            "doc_id", "change.*"
        )

    def _stored_for(self, changed_docs: DataFrame) -> DataFrame:
        """Return the stored deltas for the changed documents, skipping files outside their ``doc_id`` range."""
        min_id, max_id = changed_docs.select(F.min("doc_id"), F.max("doc_id")).first()
        deltas_in_range = self._history().where(F.col("doc_id").between(min_id, max_id))
        return deltas_in_range.join(
            broadcast_if_small(changed_docs.select("doc_id").dropna()),
            "doc_id",
            "left_semi",
        )

    def _history(self) -> DataFrame:
        compactions = self._committed("compactions")
        last_compacted_id = max(compactions, default=-1)
        uncompacted = [
            attempt
            for batch_id, attempt in self._committed("commits").items()
            if batch_id > last_compacted_id
        ]
        return self._read(
            "deltas", [*list(compactions.values())[-1:], *uncompacted], _DELTAS_SCHEMA
        )

    def _committed(self, log_name: str) -> dict[int, str]:
        """Map each batch ID to its committed attempt, in ascending batch order."""
        return {
            int(name.partition("-")[0]): name
            for name in SharedPath(self._spark, f"{self._folder}/{log_name}").names()
        }

    def _read(self, table: str, attempts: Sequence[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{table}/{attempt}" for attempt in attempts)
        )


def _attempt_name(batch_id: int) -> str:
    return f"{batch_id:020d}-{uuid.uuid4().hex}"


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the signed deltas by ``keys`` and drop groups whose counts are all zero."""
    summed = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return summed.where(" OR ".join(f"{name} <> 0" for name in _COUNT_COLUMNS))
