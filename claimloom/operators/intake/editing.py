"""Validate and apply edits: forms that replace a stored claim and list the lines to retain.

An edit contains the full claim and never changes its status or its stored line numbers. Edits can therefore
be validated independently, and the lines that an edit closes depend only on the previous edit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.codes import ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import try_cast_amount, total
from claimloom.functions.sql import columns, first_match, aliased_exprs, is_in
from claimloom.functions.terms import ASKED_VALUE, REQUEST_ORDER, claimed_value
from claimloom.operators.core.grouping import join_summary, first_row_per_key
from claimloom.operators.core.identifiers import highest_id
from claimloom.operators.core.ordering import last_of, with_running_aggregates
from claimloom.operators.core.requests import resolve_requested_claims
from claimloom.operators.core.versions import (
    LINE_KEY,
    build_non_null_patches,
    build_patches,
    revise_lines,
    with_archive_ids,
)
from claimloom.operators.intake.admission import (
    FORM_FIELDS,
    to_line_rows,
    with_line_ids,
)
from claimloom.operators.intake.components import (
    NUMERIC_FIELDS,
    STORED_COMPONENTS,
    revise_components,
)
from claimloom.operators.intake.forms import (
    EXTRA_DIAGNOSES,
    REFERRAL_CODES,
    UNKNOWN_CODE,
    UNREADABLE,
    has_detailed_schema,
    lacks_explanation,
    too_many_diagnoses,
)
from claimloom.rules import Rules
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

_EDITABLE_STATUSES = (
    ClaimStatus.ENTERED,
    ClaimStatus.CHECKED,
    ClaimStatus.RETURNED_FROM_FACILITY,
    ClaimStatus.RETURNED_FROM_BRANCH,
)
_EDIT_COLUMNS = ("claim_id", *REQUEST_ORDER, "archive_id")
_EDIT_KEY = ["request_id", "claim_id"]
_LINE_NUMBER_KEY = ["claim_id", "kind", "line_no"]


def validate_edits(
    forms: DataFrame, claims: DataFrame, lines: DataFrame, rules: Rules
) -> DataFrame:
    """Validate edits, returning one row per resolved form and claim uuid with the claim ``code`` and ``outcome``."""
    edits = materialize(resolve_requested_claims(forms, claims, "status", "code"))
    numbered_entries = edits.selectExpr(*_EDIT_KEY, "inline(lines)").where(
        "line_no IS NOT NULL"
    )
    unmatched_entries = numbered_entries.join(
        lines, _LINE_NUMBER_KEY, "left_anti"
    ).selectExpr(*_EDIT_KEY, "true AS misnumbered")
    invalid_conditions = [
        too_many_diagnoses(rules),
        lacks_explanation(rules),
        UNKNOWN_CODE,
        "over_maximum",
        "misnumbered",
    ]
    error_conditions = {
        "unreadable": UNREADABLE,
        "unknown": "claim_id IS NULL",
        "not_editable": f"NOT {is_in('status', _EDITABLE_STATUSES)}",
        "invalid": " OR ".join(invalid_conditions),
    }
    return join_summary(edits, unmatched_entries.distinct(), _EDIT_KEY).withColumns(
        columns(outcome=first_match(error_conditions, "applied"))
    )


def sequence_edits(valid_edits: DataFrame, tables: Tables) -> DataFrame:
    """Add ``archive_id`` and ``follows``, the request id of the claim's previous edit, to each valid edit."""
    return with_archive_ids(
        with_running_aggregates(
            valid_edits, ["claim_id"], REQUEST_ORDER, follows=last_of("request_id")
        ),
        tables,
    )


def get_upserted_lines(
    edits: DataFrame,
    stored_lines: DataFrame,
    exact_components: DataFrame,
    tables: Tables,
) -> DataFrame:
    """Return the lines that each edit inserts or updates (``is_stored``), with their resulting components."""
    entries = edits.selectExpr(*_EDIT_COLUMNS, "inline(lines)")
    # Deduplicate a form's entries for the same line, keeping the last one.
    deduplicated = first_row_per_key(
        entries.where("line_no IS NOT NULL"),
        ["request_id", *_LINE_NUMBER_KEY],
        "-position",
    )
    targets = stored_lines.select(*_LINE_NUMBER_KEY, "line_id")
    matched = materialize(
        deduplicated.join(targets, _LINE_NUMBER_KEY).withColumnRenamed(
            "components", "listed"
        )
    )
    merged_components = revise_components(
        matched, stored_lines, exact_components, NUMERIC_FIELDS, may_add=True
    )
    updates = matched.join(
        merged_components.select("request_id", *LINE_KEY, "components"),
        ["request_id", *LINE_KEY],
        "left",
    )
    inserts = with_line_ids(entries.where("line_no IS NULL"), tables, "request_id")
    return (
        updates.drop("listed")
        .unionByName(inserts)
        .withColumns(columns(is_stored="line_no IS NOT NULL"))
    )


def get_closed_lines(
    edits: DataFrame, stored_lines: DataFrame, upserted_lines: DataFrame
) -> DataFrame:
    """Return the lines that each edit closes: those that were current just before it and that it does not upsert."""
    open_lines = upserted_lines.selectExpr(
        "claim_id", *LINE_KEY, "request_id AS follows"
    ).unionByName(
        stored_lines.where(IS_CURRENT).select("claim_id", *LINE_KEY),
        allowMissingColumns=True,
    )
    return (
        join_summary(
            open_lines,
            edits.select(*_EDIT_COLUMNS, "follows"),
            ["claim_id", "follows"],
            "inner",
        )
        .join(upserted_lines, ["request_id", *LINE_KEY], "left_anti")
        .select(*_EDIT_COLUMNS, *LINE_KEY)
    )


def with_line_totals(
    edits: DataFrame, upserted_lines: DataFrame, closed_lines: DataFrame
) -> DataFrame:
    """Add each edit's counts of kept, added and closed lines, and recompute ``claimed`` from the remaining lines."""
    agg_exprs = {
        "lines_kept": "INT(count_if(is_stored))",
        "lines_added": "INT(count_if(NOT is_stored))",
        "lines_closed": "INT(count_if(is_stored IS NULL))",
        "claimed": total(claimed_value(ASKED_VALUE)),
    }
    edit_totals = (
        upserted_lines.unionByName(closed_lines, allowMissingColumns=True)
        .groupBy(*_EDIT_KEY)
        .agg(*aliased_exprs(**agg_exprs))
    )
    return (
        edits.drop("claimed", "lines")
        .join(edit_totals, _EDIT_KEY, "left")
        .fillna(0, list(agg_exprs))
    )


def build_claim_changes(edits: DataFrame) -> DataFrame:
    """Build the patches that each edit applies to its claim.

    Omitted fields are set to null, except the administrator, referrals, visit and care types, and pre-authorisation.
    """
    detail_cols = (
        (*REFERRAL_CODES, "care_type", "pre_authorization")
        if has_detailed_schema(edits)
        else ()
    )
    id_cols = ("insuree_id", "facility_id", "diagnosis_id", *EXTRA_DIAGNOSES)
    return edits.select(
        *_EDIT_COLUMNS,
        *build_patches(
            **{name: name for name in id_cols},
            **{name: f"body.{name}" for name in FORM_FIELDS if name != "visit_type"},
            adjustment="STRING(NULL)",
            json_ext="json_ext" if detail_cols else "STRING(NULL)",
            claimed=try_cast_amount("claimed"),
        ),
        *build_non_null_patches(
            admin_id="admin_id",
            visit_type="body.visit_type",
            **{name: name for name in detail_cols},
        ),
    )


def apply_line_edits(
    stored_lines: DataFrame,
    upserted_lines: DataFrame,
    closed_lines: DataFrame,
    tables: Tables,
) -> DataFrame:
    """Apply edits to claim lines, archiving the previous line versions under each edit's ``archive_id``."""
    updates = upserted_lines.where("is_stored").select(
        *_EDIT_COLUMNS,
        *LINE_KEY,
        *build_patches(
            **{
                name: name
                for name in (
                    "billable_id",
                    "qty_provided",
                    "price_asked",
                    "explanation",
                )
            }
        ),
        *build_non_null_patches(components=STORED_COMPONENTS),
        *(build_non_null_patches(lab="lab") if "lab" in upserted_lines.columns else ()),
        *build_patches(validity_to="CAST(NULL AS TIMESTAMP_NTZ)"),
    )
    changes = updates.unionByName(
        closed_lines.select("*", *build_patches(validity_to="requested_at")),
        allowMissingColumns=True,
    )
    inserts = to_line_rows(upserted_lines.where("NOT is_stored"))
    max_line_id = F.greatest(
        highest_id(tables, "claim_lines"), inserts.selectExpr("max(line_id)").scalar()
    )
    return revise_lines(stored_lines.unionByName(inserts), changes, max_line_id)
