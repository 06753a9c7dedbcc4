"""Validate resolved forms and build claim and line rows from the accepted ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.codes import IntakeError, LineStatus, ReviewStatus, ClaimStatus
from claimloom.functions.dates import claim_code_year
from claimloom.functions.money import try_cast_amount, overflow_amount
from claimloom.functions.sql import Constant, columns, first_match
from claimloom.functions.terms import REQUEST_ORDER
from claimloom.functions.text import deterministic_uuid
from claimloom.operators.core.identifiers import highest_id, with_new_ids
from claimloom.operators.core.requests import unstored_values
from claimloom.operators.intake.components import STORED_COMPONENTS
from claimloom.operators.intake.forms import (
    EXTRA_DIAGNOSES,
    REFERRAL_CODES,
    UNKNOWN_CODE,
    UNREADABLE,
    has_detailed_schema,
    lacks_explanation,
    too_many_diagnoses,
)
from claimloom.operators.intake.numbering import with_code_taken, with_next_codes
from claimloom.operators.intake.restores import (
    SOURCE_NOT_REJECTED,
    SOURCE_UNKNOWN,
    with_prior_restore_count,
    with_restore_source,
)
from claimloom.rules import Rules
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

# Claim columns that are copied from the form unchanged.
FORM_FIELDS = (
    "date_from",
    "date_to",
    "date_claimed",
    "visit_type",
    "guarantee",
    "explanation",
)


def validate_xml_claims(forms: DataFrame, tables: Tables) -> DataFrame:
    """Validate XML claims and add an ``error_code``. ``claimed`` is set to the total supplied by the sender."""
    error_conditions = {
        IntakeError.UNREADABLE: UNREADABLE,
        IntakeError.FACILITY: "facility_id IS NULL",
        IntakeError.DUPLICATE_CODE: "code_taken",
        IntakeError.INSUREE: "insuree_id IS NULL",
        IntakeError.END_BEFORE_START: "body.date_to < body.date_from",
        IntakeError.DIAGNOSIS: "diagnosis_id IS NULL",
        IntakeError.ZERO_TOTAL: "body.total = 0",
        IntakeError.ITEM: "array_contains(unknown_kinds, 'item')",
        IntakeError.SERVICE: "size(unknown_kinds) > 0",
        IntakeError.ADMINISTRATOR: "body.admin_code IS NOT NULL AND admin_id IS NULL",
    }
    forms_with_total = forms.withColumns(columns(claimed="body.total"))
    return _validate_with_supplied_code(
        forms_with_total, tables, "error_code", error_conditions, IntakeError.NONE
    )


def validate_entries(forms: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Validate forms that use a sender-supplied claim code and add their ``outcome``."""
    error_conditions = {
        "unreadable": UNREADABLE,
        "no_code": "coalesce(body.code, '') = ''",
        "long_code": f"length(body.code) > {rules.max_code_length}",
        "duplicate_code": "code_taken",
        "unknown_reference": UNKNOWN_CODE,
        "over_maximum": "over_maximum",
    }
    return _validate_with_supplied_code(
        forms, tables, "outcome", error_conditions, "entered"
    )


def validate_creations(
    forms: DataFrame, tables: Tables, rules: Rules, prefix: Column | None = None
) -> DataFrame:
    """Validate entry forms, adding an ``outcome`` and, for accepted forms, a generated ``code``.

    ``prefix`` derives the code prefix from the form's columns. It defaults to the year followed by a hyphen.
    """
    claims = tables["claims"]
    error_conditions = {
        "unreadable": UNREADABLE,
        "restore_unknown": SOURCE_UNKNOWN,
        "restore_not_rejected": SOURCE_NOT_REJECTED,
        "restore_limit": "false",
        "too_many_diagnoses": too_many_diagnoses(rules),
        "explanation_required": lacks_explanation(rules),
        "unknown_reference": UNKNOWN_CODE,
        "over_maximum": "over_maximum",
    }
    forms = _with_claim_ids(with_restore_source(forms, claims), tables)
    if rules.max_restores is not None:
        forms = with_prior_restore_count(
            forms,
            claims,
            rules.max_restores,
            f"{first_match(error_conditions)} IS NULL",
        )
        error_conditions["restore_limit"] = f"earlier_restores >= {rules.max_restores}"
    validated = forms.withColumns(
        columns(outcome=first_match(error_conditions, "created"))
    ).withColumns(columns(accepted="outcome = 'created'"))
    if prefix is None:
        prefix = F.expr(f"concat({claim_code_year('requested_at')}, '-')")
    accepted = validated.where("accepted").select(
        *REQUEST_ORDER, prefix.alias("prefix")
    )
    codes = with_next_codes(accepted, claims, REQUEST_ORDER, "code", rules.code_digits)
    return validated.join(codes.select("request_id", "code"), "request_id", "left")


def build_new_claims(validated_forms: DataFrame) -> DataFrame:
    """Build ``claims`` rows from the accepted forms."""
    return conform_to_schema(
        validated_forms.where("accepted"),
        "claims",
        **{name: f"body.{name}" for name in FORM_FIELDS},
        claim_uuid=deterministic_uuid(
            "concat_ws('/', request_id, requested_at, claim_id)"
        ),
        status=str(ClaimStatus.ENTERED),
        review_status=str(ReviewStatus.IDLE),
        feedback_status=str(ReviewStatus.IDLE),
        claimed=try_cast_amount("claimed"),
        validity_from="requested_at",
    )


def get_unstored_claim_values(forms: DataFrame) -> DataFrame:
    """Return the values dropped when forms were stored: overflowing totals and excess or unknown optional codes."""
    is_stored = f"get(array({', '.join(EXTRA_DIAGNOSES)}), place) IS NOT NULL"
    optional_codes = {"admin_id": "body.admin_code"}
    if has_detailed_schema(forms):
        optional_codes |= {
            name: code for name, (_table, _kind, code) in REFERRAL_CODES.items()
        }
    return unstored_values(
        forms,
        claimed=f"array({overflow_amount('claimed')})",
        extra_diagnoses=f"filter(body.extra_diagnoses, (code, place) -> NOT {is_stored})",
        **{
            code.removeprefix("body."): f"array(IF({name} IS NULL, {code}, NULL))"
            for name, code in optional_codes.items()
        },
    )


def build_new_entries(validated_forms: DataFrame, tables: Tables) -> DataFrame:
    """Explode accepted forms into line entries with a ``line_id``. ``line_no`` defaults to the 1-based position."""
    entries = validated_forms.where("accepted").selectExpr(
        "claim_id", "requested_at", "inline(lines)"
    )
    return with_line_ids(
        entries.withColumns(columns(line_no="coalesce(line_no, position + 1)")), tables
    )


def with_line_ids(entries: DataFrame, tables: Tables, *form_key: str) -> DataFrame:
    """Assign a new ``line_id`` to each line entry, increasing with its position in the form."""
    max_line_id = highest_id(tables, "claim_lines")
    return with_new_ids(
        entries, ["claim_id", *form_key], "line_id", max_line_id, then_by=["position"]
    )


def to_line_rows(entries: DataFrame) -> DataFrame:
    """Convert line entries with assigned ids to ``claim_lines`` rows."""
    passed_status = str(LineStatus.PASSED)
    return conform_to_schema(
        entries,
        "claim_lines",
        status=passed_status,
        components=STORED_COMPONENTS,
        validity_from="requested_at",
    )


def _validate_with_supplied_code(
    forms: DataFrame,
    tables: Tables,
    output_col: str,
    error_conditions: dict[Constant, str],
    success_value: Constant,
) -> DataFrame:
    other_conditions = {
        error: condition
        for error, condition in error_conditions.items()
        if condition != "code_taken"
    }
    checked = with_code_taken(
        _with_claim_ids(forms, tables),
        tables["claims"],
        f"{first_match(other_conditions)} IS NULL",
    )
    result_exprs = {
        output_col: first_match(error_conditions, success_value),
        "accepted": f"{first_match(error_conditions)} IS NULL",
    }
    return checked.withColumns(columns(**result_exprs))


def _with_claim_ids(forms: DataFrame, tables: Tables) -> DataFrame:
    """Assign each form the ``claim_id`` to use if it is accepted, and materialize the result."""
    return materialize(
        with_new_ids(forms, ["request_id"], "claim_id", highest_id(tables, "claims"))
    )
