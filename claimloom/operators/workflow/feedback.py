"""Mark claims for review or feedback, prompt officers, and record patient feedback."""

from pyspark.sql import DataFrame

from claimloom.codes import ReviewStatus
from claimloom.functions.sql import columns, first_match, aliased_exprs, switch
from claimloom.functions.terms import REQUEST_ORDER, REQUEST_SORT_KEY
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.requests import resolve_requested_claims
from claimloom.operators.core.versions import build_patches
from claimloom.sources.payloads import FEEDBACK
from claimloom.sources.tables import Tables

# Target status for each request type.
REVIEW_MARKS = {
    "select_review": ReviewStatus.SELECTED,
    "skip_review": ReviewStatus.SKIPPED,
    "bypass_review": ReviewStatus.BYPASSED,
}
FEEDBACK_MARKS = {
    "skip_feedback": ReviewStatus.SKIPPED,
    "bypass_feedback": ReviewStatus.BYPASSED,
}

_FEEDBACK_STRUCT = f"struct({', '.join(f'body.{name}' for name in FEEDBACK)}, requested_at AS feedback_at)"
_PROMPT_IS_OPEN = "(prompt IS NOT NULL AND prompt.validity_to IS NULL)"


def resolve_mark_requests(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Look up the stored claim for each mark request and UUID, and add ``new_review`` and ``new_feedback``."""
    new_status_cols = columns(
        new_review=switch("request_type", REVIEW_MARKS),
        new_feedback=switch("request_type", FEEDBACK_MARKS),
    )
    return resolve_requested_claims(
        requests, claims, "review_status", "feedback_status", "prompt"
    ).withColumns(new_status_cols)


def build_mark_changes(mark_requests: DataFrame) -> DataFrame:
    """Build patches from mark requests for known claims. Skipping or bypassing feedback also closes the prompt."""
    return _with_prompt_close_patch(mark_requests, "new_feedback IS NOT NULL").select(
        "*",
        *build_patches("new_review IS NOT NULL", review_status="new_review"),
        *build_patches("new_feedback IS NOT NULL", feedback_status="new_feedback"),
    )


def summarise_marks(mark_requests: DataFrame) -> DataFrame:
    """Return the mark count, final review and feedback statuses, and prompt close time for each marked claim."""

    def latest_status_expr(new_col: str, stored_col: str) -> str:
        return f"coalesce(max_by({new_col}, {REQUEST_SORT_KEY}) FILTER (WHERE {new_col} IS NOT NULL), max({stored_col}))"

    closes_prompt = f"new_feedback IS NOT NULL AND {_PROMPT_IS_OPEN}"
    return mark_requests.groupBy("claim_id").agg(
        *aliased_exprs(
            marks="CAST(count(*) AS INT)",
            review_status=latest_status_expr("new_review", "review_status"),
            feedback_status=latest_status_expr("new_feedback", "feedback_status"),
            prompt_closed_at=f"min(requested_at) FILTER (WHERE {closes_prompt})",
        )
    )


def find_officers(requests: DataFrame, claims: DataFrame, tables: Tables) -> DataFrame:
    """Find the officer to prompt for each request and claim UUID.

    Picks the lowest ``staff_id`` among officers who have a phone number and serve the insuree's or family's village.
    """
    officers_by_location_code = (
        tables.current("staff")
        .where("staff_role = 'officer' AND phone <> ''")
        .selectExpr(
            "struct(staff_id, phone, code) AS officer",
            "explode(location_codes) AS village",
        )
        .groupBy(*aliased_exprs(code="village"))
        .agg(*aliased_exprs(officer="min(officer)"))
    )
    officers_by_location_id = (
        tables["locations"]
        .join(officers_by_location_code, "code")
        .select("location_id", "officer")
    )
    requested_claims = resolve_requested_claims(requests, claims, "insuree_id").join(
        tables["insurees"].select("insuree_id", "village_id", "family_village_id"),
        "insuree_id",
        "left",
    )
    for village_col, officer_col in {
        "village_id": "own_officer",
        "family_village_id": "family_officer",
    }.items():
        requested_claims = requested_claims.join(
            officers_by_location_id.toDF(village_col, officer_col), village_col, "left"
        )
    return requested_claims.withColumns(
        columns(officer="least(own_officer, family_officer)")
    ).select(
        "claim_id",
        "claim_uuid",
        *REQUEST_ORDER,
        *aliased_exprs(
            outcome=first_match(
                {"unknown": "claim_id IS NULL", "no_officer": "officer IS NULL"},
                "prompted",
            ),
            officer_id="officer.staff_id",
            officer_code="officer.code",
            phone="officer.phone",
            prompt_date="IF(officer IS NULL, NULL, CAST(requested_at AS DATE))",
        ),
    )


def build_prompt_changes(prompts: DataFrame) -> DataFrame:
    """Build patches that select each prompted claim for feedback and store its latest prompt."""
    prompt_struct = (
        "struct(officer_code, prompt_date, CAST(NULL AS TIMESTAMP_NTZ) AS validity_to)"
    )
    patches = build_patches(
        feedback_status=str(ReviewStatus.SELECTED), prompt=prompt_struct
    )
    return prompts.select("claim_id", *REQUEST_ORDER, *patches)


def close_open_prompts(prompts: DataFrame, close_requests: DataFrame) -> DataFrame:
    """Close each open prompt at its claim's earliest close request, but no earlier than its ``validity_from``."""
    close_times = close_requests.groupBy("claim_id").agg(
        *aliased_exprs(closed_at="min(requested_at)")
    )
    validity_to_expr = "coalesce(validity_to, IF(closed_at IS NULL, NULL, greatest(closed_at, validity_from)))"
    return join_summary(prompts, close_times, ["claim_id"]).withColumns(
        columns(validity_to=validity_to_expr)
    )


def build_feedback_changes(responses: DataFrame) -> DataFrame:
    """Build patches from parsed responses for known claims. Each fully replaces the feedback and closes the prompt."""
    return _with_prompt_close_patch(responses, "true").select(
        "*",
        *build_patches(
            feedback=_FEEDBACK_STRUCT, feedback_status=str(ReviewStatus.DELIVERED)
        ),
    )


def merge_feedback(claims: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the latest response for each claim into its stored feedback.

    Returns one row per claim with feedback, with an ``outcome`` of ``kept``, ``inserted`` or ``replaced``.
    """
    latest_responses = responses.groupBy("claim_id").agg(
        *aliased_exprs(answer=f"max_by({_FEEDBACK_STRUCT}, {REQUEST_SORT_KEY})")
    )
    outcome = first_match(
        {"kept": "answer IS NULL", "inserted": "feedback IS NULL"}, "replaced"
    )
    return (
        claims.join(latest_responses, "claim_id", "left")
        .withColumns(columns(final="coalesce(answer, feedback)"))
        .where("final IS NOT NULL")
        .selectExpr(
            "claim_id",
            f"{outcome} AS outcome",
            "final.*",
            f"IF(answer IS NULL, feedback_status, {ReviewStatus.DELIVERED}) AS feedback_status",
        )
    )


def _with_prompt_close_patch(requests: DataFrame, close_condition: str) -> DataFrame:
    """Add a patch that closes a claim's open prompt on its earliest request matching ``close_condition``."""
    first_requests = (
        requests.where(close_condition)
        .groupBy("claim_id")
        .agg(*aliased_exprs(closing=f"min({REQUEST_SORT_KEY})"))
    )
    closed_prompt = (
        "struct(prompt.officer_code, prompt.prompt_date, requested_at AS validity_to)"
    )
    return join_summary(requests, first_requests, ["claim_id"]).select(
        "*",
        *build_patches(
            f"closing.request_id = request_id AND {_PROMPT_IS_OPEN}",
            prompt=closed_prompt,
        ),
    )
