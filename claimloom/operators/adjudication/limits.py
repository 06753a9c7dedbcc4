"""Resolve the deductible and ceiling that apply to a claim, and their prior usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.codes import CAPPED_CATEGORIES
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents
from claimloom.functions.sql import columns, null_as_false, switch
from claimloom.functions.terms import NO_REJECTION_REASON, PASSED
from claimloom.operators.core.grouping import semi_join, join_summary
from claimloom.operators.core.temporal import (
    CLOSED_FIRST,
    join_as_of,
    with_trailing_total,
)
from claimloom.sources.schemas import LIMIT_SCOPES, LIMIT_SETS
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

# The lines of a claim that share one policy and product are valued together and posted as one ledger row.
GROUP_KEY = ["claim_id", "policy_id", "product_id"]
GROUP_ATTRIBUTES = ["insuree_id", "target_date", "version_id", "hospital_visit"]

# Maps each limit to its column prefixes: (amount in the products table, usage in the ledger).
LIMITS = {"deductible": ("ded", "ded"), "ceiling": ("max", "rem")}
LEDGER_AMOUNTS = [
    f"{prefix}_{limit_set}" for _, prefix in LIMITS.values() for limit_set in LIMIT_SETS
]

PAYABLE = f"({PASSED} AND {NO_REJECTION_REASON} AND policy_id IS NOT NULL AND version_id IS NOT NULL)"
CATEGORY_CAP = switch(
    "category",
    {name: f"category_caps[{index}]" for index, name in enumerate(CAPPED_CATEGORIES)},
)

_SHARED_SCOPES = {"policy": ["policy_id"], "insuree": ["policy_id", "insuree_id"]}
_LIMIT_SET_CONDITIONS = {
    "g": "true",
    "ip": "hospital_visit",
    "op": "NOT hospital_visit",
}

# For outpatient care only, a threshold of 0 disables the per-member ceiling increase.
_THRESHOLD = {"g": "threshold", "ip": "threshold", "op": "nullif(threshold, 0)"}


def with_product_version(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the product's ``version_id`` as of the target date, its ``category_caps``, and ``hospital_visit``."""
    versions = tables.lookup("products").selectExpr(
        "product_id AS version_id",
        "explode(array_distinct(array(product_id, legacy_id))) AS product_id",
        "ceiling_interpretation",
        f"array({', '.join(f'max_amount_{name.lower()}' for name in CAPPED_CATEGORIES)}) AS category_caps",
        "validity_from",
        "validity_to",
    )
    is_hospital_visit = switch(
        "ceiling_interpretation",
        {"stay": "inpatient", "facility": "facility_level = 'H'"},
    )
    return join_as_of(
        lines, versions, ["product_id"], "target_date", f"{CLOSED_FIRST}, version_id"
    ).selectExpr(
        "* EXCEPT (ceiling_interpretation)",
        f"{null_as_false(is_hospital_visit)} AS hospital_visit",
    )


def with_limits(groups: DataFrame, tables: Tables) -> DataFrame:
    """Add ``members`` and each of the ``LIMITS`` with its ``_scope``; limits the product does not define are null.

    ``groups`` has one row per ``GROUP_KEY``, with the ``GROUP_ATTRIBUTES``. A policy-level amount in the ceiling's
    limit set overrides the ceiling, and increases with each member above the threshold, up to a cap.
    """
    increased_ceiling = "least(family.amount + (members - family.threshold) * family.per_member, family.cap)"
    ceiling = f"IF(members > family.threshold, {increased_ceiling}, coalesce(family.amount, ceiling))"
    return (
        _with_member_count(groups, tables.current("policy_members"))
        .join(_product_limits(tables), ["version_id", "hospital_visit"])
        .withColumns(
            columns(
                deductible=round_to_cents("deductible"), ceiling=round_to_cents(ceiling)
            )
        )
        .drop("family")
    )


def with_prior_usage(group_limits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``_used`` column per limit with other claims' usage: the ledger total minus the claim's own postings."""
    sum_exprs = [F.sum(name).alias(name) for name in LEDGER_AMOUNTS]
    joined = group_limits = materialize(group_limits)
    ledger = materialize(semi_join(ledger.where(IS_CURRENT), group_limits, "policy_id"))
    for scope, scope_keys in _SHARED_SCOPES.items():
        for name, join_keys in (
            (f"{scope}_total", scope_keys),
            (f"{scope}_own", [*scope_keys, "claim_id"]),
        ):
            joined = join_summary(
                joined,
                ledger.groupBy(*join_keys).agg(F.struct(*sum_exprs).alias(name)),
                join_keys,
            )
    usage_exprs = (
        f"{round_to_cents(_prior_usage_expr(limit, prefix))} AS {limit}_used"
        for limit, (_, prefix) in LIMITS.items()
    )
    return joined.selectExpr(*group_limits.columns, *usage_exprs)


def _product_limits(tables: Tables) -> DataFrame:
    """Return limits, their scopes and the ceiling's ``family`` terms per product version and ``hospital_visit``."""
    family_terms = {
        limit_set: f"""IF(max_{limit_set}_policy <> 0, struct(
            max_{limit_set}_policy AS amount, {_THRESHOLD[limit_set]} AS threshold,
            coalesce(extra_member_{limit_set}, 0) AS per_member, nullif(absolute_cap_{limit_set}, 0) AS cap), NULL)"""
        for limit_set in LIMIT_SETS
    }
    return (
        tables.lookup("products")
        .selectExpr("*", "explode(array(true, false)) AS hospital_visit")
        .selectExpr(
            "*",
            *(
                f"{_first_nonzero_limit(prefix)} AS _{limit}"
                for limit, (prefix, _) in LIMITS.items()
            ),
        )
        .selectExpr(
            "product_id AS version_id",
            "hospital_visit",
            *(f"_{limit}.amount AS {limit}" for limit in LIMITS),
            *(
                f"concat(_{limit}.limit_set, '_', _{limit}.scope) AS {limit}_scope"
                for limit in LIMITS
            ),
            f"{switch('_ceiling.limit_set', family_terms)} AS family",
        )
    )


def _first_nonzero_limit(prefix: str) -> str:
    """Build SQL for the first nonzero limit, checking general before visit-specific limits and narrow scopes first."""
    branches = (
        f"WHEN {_LIMIT_SET_CONDITIONS[limit_set]} AND {prefix}_{limit_set}_{scope} <> 0 "
        f"THEN struct({prefix}_{limit_set}_{scope} AS amount, '{limit_set}' AS limit_set, '{scope}' AS scope)"
        for limit_set in LIMIT_SETS
        for scope in LIMIT_SCOPES
    )
    return f"CASE {' '.join(branches)} END"


def _with_member_count(groups: DataFrame, members: DataFrame) -> DataFrame:
    member_deltas = members.where("member_start <= member_expiry").selectExpr(
        "policy_id",
        "stack(2, member_start, 1L, date_add(member_expiry, 1), -1L) AS (day, amount)",
    )
    return with_trailing_total(
        groups, member_deltas, "policy_id", "target_date", "members"
    )


def _prior_usage_expr(limit: str, prefix: str) -> str:
    usage_by_scope = {
        f"{limit_set}_{scope}": f"coalesce({scope}_total.{column}, 0) - coalesce({scope}_own.{column}, 0)"
        for limit_set, column in ((name, f"{prefix}_{name}") for name in LIMIT_SETS)
        for scope in _SHARED_SCOPES
    }
    return switch(
        f"{limit}_scope",
        usage_by_scope,
        otherwise=f"IF({limit}_scope IS NULL, NULL, 0)",
    )
