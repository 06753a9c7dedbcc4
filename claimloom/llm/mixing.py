"""Mixing sources to target weights by weighted fair queueing (Demers et al. 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative token count, including the document itself, divided by the source's target. The queues
are merged by finish time and truncated at the token budget. Every prefix of the mix therefore matches the
target proportions, to within one document per source.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import (
    alias_columns,
    document_key,
    join_lookup,
    unique_column_name,
)
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import (
    with_global_row_number,
    sum_of,
    with_running_aggregates_by_range,
)
from claimloom.sources.scratch import materialize

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

_ENTRY_KEY_COLUMNS = ("doc_id", "text_hash", "source")
# Sort order within each source's queue.
_SORT_COLUMNS = ("epoch", "shuffle", "doc_id", "text_hash")


class MixPlan(NamedTuple):
    """A sampling plan that references documents by ``doc_id``, ``text_hash`` and ``source`` and stores no text.

    Attributes:
        sizes: The ``size`` of every input row.
        targets: The ``source_size`` and ``target`` of every ``source``.
        turns: One row per sampled document and ``epoch``, with the number of preceding tokens as ``mix_offset``.
        seed: The random seed used to shuffle documents.
    """

    sizes: DataFrame
    targets: DataFrame
    turns: DataFrame
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size_expr: str = WORD_COUNT,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents to sample, how often and in what order. Documents are never split.

    Null sources and ids are treated as ordinary values. A null or empty text has size 0. The mix stops before
    the first document that would exceed the budget, regardless of its length. Finish time ties are broken by
    source. Duplicate rows form one queue entry with their total size, so they are sampled together. Empty
    input produces an empty mix.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source`` columns.
        weights: Rows of ``source`` and ``weight``, summed per source. Sources without a positive weight are
            excluded from the mix.
        budget_share: The token budget, as a multiple of the total size of all documents.
        max_epochs: Caps each target at this multiple of the source's size. The excess is redistributed to
            the other sources by weight.
        size_expr: SQL expression for a document's token count, such as a column name. Null counts as 0.
        seed: The random seed used to shuffle documents.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    sizes = materialize(
        docs.select(
            *alias_columns(_entry_key()),
            F.expr(f"bigint(greatest({size_expr}, 0)) AS size"),
        )
    )
    budget = budget_share * (sizes.select(F.sum("size")).first()[0] or 0)
    targets = _allocate_token_budget(sizes, weights, budget, max_epochs)

    entries = sizes.groupBy(*_ENTRY_KEY_COLUMNS).agg(F.sum("size").alias("tokens"))
    last_epoch = f"int(least(floor(target / source_size), {math.ceil(max_epochs) - 1}))"
    epoch_entries = (
        join_lookup(
            entries, targets.where("target > 0"), {"source": F.col("source")}, "inner"
        )
        .withColumn("epoch", F.explode(F.expr(f"sequence(0, {last_epoch})")))
        .withColumn(
            "shuffle",
            _shuffle_key(seed, F.col("epoch"), F.col("doc_id"), F.col("text_hash")),
        )
    )
    with_finish_times = (
        with_running_aggregates_by_range(
            epoch_entries, ["source"], _SORT_COLUMNS, served=sum_of("tokens")
        )
        .withColumn("served", F.expr("coalesce(served, 0) + tokens"))
        .where(F.col("served") <= max_epochs * F.col("source_size"))
        .selectExpr("source", *_SORT_COLUMNS, "tokens", "served / target AS finish")
    )
    schedule = (
        with_running_aggregates_by_range(
            with_finish_times,
            [],
            ["finish", "source", *_SORT_COLUMNS],
            mix_offset=sum_of("tokens"),
        )
        .fillna({"mix_offset": 0})
        .where(F.col("mix_offset") + F.col("tokens") <= budget)
    )
    return MixPlan(
        sizes,
        targets,
        materialize(
            schedule.select(*_ENTRY_KEY_COLUMNS, "epoch", "shuffle", "mix_offset")
        ),
        seed,
    )


def mix_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row once per ``epoch`` in which it is sampled. Sort by ``mix_offset`` to get the mix order."""
    return join_lookup(docs, plan.turns, _entry_key(), "inner")


def select_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row once per ``epoch`` in which it is sampled, without its position in the mix.

    The mix takes a prefix of each queue, and a row's sort key can be computed from the row alone. Joining to
    one cutoff per source therefore avoids shuffling the texts for a join with the full schedule.
    """
    cutoff_col = unique_column_name(docs, "last")
    cutoffs = materialize(
        plan.turns.groupBy("source").agg(
            F.max(F.struct(*_SORT_COLUMNS)).alias(cutoff_col)
        )
    )
    epoch, doc_key = F.col("epoch"), document_key()
    sort_key = F.struct(
        epoch,
        _shuffle_key(plan.seed, epoch, *doc_key.values()).alias("shuffle"),
        *alias_columns(doc_key),
    )
    return (
        join_lookup(docs, cutoffs, {"source": F.col("source")}, "inner")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col(cutoff_col)["epoch"]))
        )
        .where(sort_key <= F.col(cutoff_col))
        .drop(cutoff_col)
    )


def compute_token_usage(plan: MixPlan) -> DataFrame:
    """Return each input row's ``size`` and tokens ``taken``, with its source's ``source_size`` and ``target``."""
    usage = plan.turns.groupBy(*_ENTRY_KEY_COLUMNS).agg(
        F.count("*").alias("uses"), F.min("mix_offset").alias("first_offset")
    )
    return join_lookup(
        join_summary(plan.sizes, usage, _ENTRY_KEY_COLUMNS),
        plan.targets,
        {"source": F.col("source")},
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(uses, 0) AS taken",
        "source",
        "first_offset",
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, with sources sorted by code point and nulls last."""
    numbered_sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("number") - 1) % len(weights)).cast("int"),
    )
    return numbered_sources.select("source", weight.alias("weight"))


def _shuffle_key(seed: int, epoch: Column, doc_id: Column, text_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_id, text_hash)


def _entry_key() -> dict[str, Column]:
    return {**document_key(), "source": F.col("source")}


def _allocate_token_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget in proportion to weight, up to each source's cap (water-filling).

    Sources saturate in order of ``cap / weight``. Capping a prefix and splitting the remaining budget among
    the rest gives a lower bound on tokens per unit weight. The bound is exact for the correct prefix.
    """
    # Sum as decimals so the result does not depend on row order.
    source_weights = weights.groupBy("source").agg(
        F.expr("sum(CAST(weight AS DECIMAL(28, 12))) AS weight")
    )
    sources = materialize(
        join_summary(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            source_weights,
            ["source"],
        ).withColumns(
            {
                "weight": F.expr("greatest(weight, 0)"),
                "cap": float(max_epochs) * F.col("source_size"),
            }
        )
    )
    total_weight = sources.select(F.sum("weight")).first()[0] or 0
    weighted_sources = sources.where("weight > 0").withColumn(
        "full_at", F.expr("cap / weight")
    )
    running_totals = with_running_aggregates_by_range(
        weighted_sources,
        [],
        ["full_at", "source"],
        capped=sum_of("cap"),
        spent=sum_of("weight"),
    )
    lower_bound = (budget - F.expr("coalesce(capped, 0)")) / (
        F.lit(total_weight) - F.expr("coalesce(spent, 0)")
    )
    tokens_per_weight = running_totals.select(F.max(lower_bound)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        F.least("cap", tokens_per_weight * F.col("weight")).alias("target"),
    )
