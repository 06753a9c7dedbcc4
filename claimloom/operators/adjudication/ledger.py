"""Posting to the ledger, which records how much of each policy's limits its claims have used."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from claimloom.codes import CAPPED_CATEGORIES, ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import columns, first_match, literal, aliased_exprs, is_in
from claimloom.functions.terms import IS_ACTIVE, PASSED
from claimloom.operators.adjudication.context import build_visits, with_facility
from claimloom.operators.adjudication.limits import (
    CATEGORY_CAP,
    GROUP_KEY,
    with_product_version,
)
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.identifiers import highest_id, with_new_ids
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

CORRECTION_COLUMNS = (
    "claim_id",
    "policy_id",
    "correction",
    "postings",
    "due_deducted",
    "due_paid",
    "posted_deducted",
    "posted_paid",
)


def aggregate_postings(valued_lines: DataFrame) -> DataFrame:
    """Sum the amounts deducted, paid under the ceiling and paid under a category cap, per claim, policy and product."""
    return valued_lines.groupBy(
        *GROUP_KEY, "insuree_id", "hospital_visit", "category"
    ).agg(
        *aliased_exprs(
            deducted=total("deducted"),
            paid=total("paid", where="NOT exempt"),
            under_cap=total("within_category", where="category_cap > 0"),
        )
    )


def build_ledger_rows(postings: DataFrame, max_id: Column, posted_at: str) -> DataFrame:
    """Convert postings to ledger rows with IDs above ``max_id``, valid from the SQL expression ``posted_at``."""
    amount_exprs = {
        f"rem_{name.lower()}": f"IF(category = '{name}', under_cap, 0)"
        for name in CAPPED_CATEGORIES
    }
    for prefix, amount in (("ded", "deducted"), ("rem", "paid")):
        amount_exprs[f"{prefix}_g"] = amount
        amount_exprs[f"{prefix}_ip"] = f"IF(hospital_visit, {amount}, NULL)"
        amount_exprs[f"{prefix}_op"] = f"IF(hospital_visit, NULL, {amount})"
    postings_with_ids = with_new_ids(postings, GROUP_KEY, "ledger_id", max_id)
    return conform_to_schema(
        postings_with_ids, "claim_ledger", validity_from=posted_at, **amount_exprs
    )


def post_ledger(
    ledger: DataFrame, postings: DataFrame, request_times: DataFrame, max_id: Column
) -> DataFrame:
    """Close the current ledger rows of the claims in ``request_times`` and append their postings (SCD Type 2).

    The change takes effect at the later of each claim's ``requested_at`` and its current rows' latest start time.
    """
    latest_starts = (
        ledger.where(IS_CURRENT)
        .groupBy("claim_id")
        .agg(*aliased_exprs(began="max(validity_from)"))
    )
    posting_times = request_times.join(latest_starts, "claim_id", "left").selectExpr(
        "claim_id", "greatest(requested_at, began) AS posted_at"
    )
    ledger_with_times = ledger.join(posting_times, "claim_id", "left")
    updated_ledger = conform_to_schema(
        ledger_with_times,
        "claim_ledger",
        validity_to="coalesce(validity_to, posted_at)",
    )
    return updated_ledger.unionByName(
        build_ledger_rows(postings.join(posting_times, "claim_id"), max_id, "posted_at")
    )


def post_ledger_by_step(
    ledger: DataFrame, postings: DataFrame, steps: DataFrame, max_id: Column
) -> DataFrame:
    """Like ``post_ledger``, but for multi-step claims: each step closes the previous step's rows.

    ``steps`` is ``Batch.steps`` plus ``requested_at`` and ``paid``, which is null if the step posted nothing.
    """
    latest_starts = (
        ledger.where(IS_CURRENT)
        .groupBy("claim_id")
        .agg(*aliased_exprs(began="max(validity_from)"))
    )
    first_empty_steps = (
        steps.where("paid IS NULL")
        .groupBy("claim_id")
        .agg(*aliased_exprs(cleared="min(turn)"))
    )
    # The stored rows' latest start is a lower bound on posting times until a step leaves the claim with no postings.
    posted_at = (
        "greatest(requested_at, IF(turn > cleared, NULL, began)) AS requested_at"
    )
    steps_with_bounds = join_summary(
        join_summary(steps, latest_starts, ["claim_id"]),
        first_empty_steps,
        ["claim_id"],
    )
    request_times = materialize(
        steps_with_bounds.selectExpr(
            "claim_id AS posted_by", "step_id AS claim_id", "previous_step", posted_at
        )
    )
    end_times = request_times.selectExpr(
        "previous_step AS claim_id", "requested_at AS ended"
    )
    step_validity = request_times.select("claim_id", "posted_by").join(
        end_times, "claim_id", "left"
    )
    updated_ledger = post_ledger(ledger, postings, request_times, max_id).join(
        step_validity, "claim_id", "left"
    )
    return conform_to_schema(
        updated_ledger,
        "claim_ledger",
        claim_id="coalesce(posted_by, claim_id)",
        validity_to="coalesce(validity_to, ended)",
    )


def find_corrections(
    claims: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile postings with lines, returning ``CORRECTION_COLUMNS`` per mismatched finalised claim and policy."""
    finalised_claims = build_visits(
        claims.where(
            f"{IS_CURRENT} AND {is_in('status', [ClaimStatus.REJECTED, ClaimStatus.VALUATED, ClaimStatus.REIMBURSED])}"
        ),
        "category",
        f"status <> {ClaimStatus.REJECTED} AS accepted",
    )
    line_amounts = lines.where(
        f"{PASSED} AND {IS_ACTIVE} AND policy_id IS NOT NULL"
    ).selectExpr(*GROUP_KEY, "deducted", "price_valuated AS paid", "false AS posted")
    posted_amounts = ledger.where(IS_CURRENT).selectExpr(
        "claim_id", "policy_id", "NULL", "ded_g", "rem_g", "true"
    )
    totals = (
        line_amounts.union(posted_amounts)
        .groupBy("claim_id", "policy_id")
        .agg(
            *aliased_exprs(
                product_id="min(product_id)",
                has_lines="bool_or(NOT posted)",
                postings="count_if(posted)",
                due_deducted=total("deducted", where="NOT posted"),
                due_paid=total("paid", where="NOT posted"),
                posted_deducted=total("deducted", where="posted"),
                posted_paid=total("paid", where="posted"),
            )
        )
    )
    needs_posting = "(accepted AND has_lines)"
    correction = first_match(
        {
            "insert": f"{needs_posting} AND postings = 0",
            "remove": f"NOT {needs_posting} AND postings > 0",
            "replace": f"{needs_posting} AND (postings > 1 OR due_deducted <> posted_deducted OR due_paid <> posted_paid)",
        }
    )
    return (
        totals.join(finalised_claims, "claim_id")
        .withColumns(
            columns(
                correction=correction,
                due_deducted=f"IF({needs_posting}, due_deducted, NULL)",
                due_paid=f"IF({needs_posting}, due_paid, NULL)",
            )
        )
        .where("correction IS NOT NULL")
    )


def apply_ledger_corrections(
    ledger: DataFrame, corrections: DataFrame, tables: Tables, corrected_at: datetime
) -> DataFrame:
    """Close incorrect ledger rows and append a new row for each ``insert`` or ``replace`` correction."""
    upserts = with_facility(corrections.where("correction <> 'remove'"), tables)
    postings = with_product_version(upserts, tables).withColumns(
        columns(
            deducted="due_deducted",
            paid="due_paid",
            under_cap=round_to_cents(f"IF({CATEGORY_CAP} > 0, due_paid, 0)"),
        )
    )
    flagged_ledger = ledger.join(
        corrections.select("claim_id", "policy_id", "correction"),
        ["claim_id", "policy_id"],
        "left",
    )
    closed_at = (
        f"coalesce(validity_to, IF(correction IS NULL, NULL, {literal(corrected_at)}))"
    )
    updated_ledger = conform_to_schema(
        flagged_ledger, "claim_ledger", validity_to=closed_at
    )
    return updated_ledger.unionByName(
        build_ledger_rows(
            postings, highest_id(tables, "claim_ledger"), literal(corrected_at)
        )
    )
