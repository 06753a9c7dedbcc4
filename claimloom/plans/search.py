"""Search and lookup jobs. Default arguments match the claims team's routine queries."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.codes import ClaimStatus
from claimloom.operators.reporting import access, lookups, search
from claimloom.operators.reporting.search import ClaimFilter
from claimloom.plans.defaults import AS_OF, REPORT_END
from claimloom.sources.tables import Tables

_DEFAULT_START_DATE = date(2024, 1, 1)

OUTPATIENT_QUEUE = ClaimFilter(
    equal={"care_type": "OPD"}, between={"date_claimed": (_DEFAULT_START_DATE, None)}
)
QUEUE_STATUSES = (19, 20, 4, 22, 17, 18, 21, 2, 3)
LARGER_OUTPATIENT_CLAIMS = ClaimFilter(
    statuses=(
        ClaimStatus.ENTERED,
        ClaimStatus.CHECKED,
        ClaimStatus.VALUATED,
        ClaimStatus.FLAGGED,
    ),
    equal={"care_type": "OPD"},
    between={"date_claimed": (_DEFAULT_START_DATE, REPORT_END), "claimed": (100, None)},
    code_prefix="clm",
    facility="facility_level IN ('H', 'C')",
)
COMMON_BILLABLES = {
    "item": tuple(f"I{number:04}" for number in range(1, 10)),
    "service": ("S0001", "S0002", "S0003"),
    "lab": tuple(f"L{number:04}" for number in range(1, 10)),
}
FLAGGED_ON_MOBILE = {"channel": "mobile", "audit": {"flag": True}}
FILE_ATTACHMENTS = {"general_type": "FILE"}
PDF_INVOICES = {"title": "invoice", "mime": "pdf"}


def search_claims(
    spark: SparkSession,
    source: str,
    *,
    wanted: ClaimFilter = LARGER_OUTPATIENT_CLAIMS,
    order: Sequence[str] = ("-claimed",),
    page_size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Filter, sort and paginate current claims. Returns all pages unless ``page`` is given."""
    output_columns = ("code", "status", "date_claimed", "claimed")
    required_columns = dict.fromkeys(
        [
            "claim_id",
            *output_columns,
            *(sort_key.removeprefix("-") for sort_key in order),
        ]
    )
    matching_claims = _find_current_claims(spark, source, wanted).select(
        *required_columns
    )
    return search.paginate(matching_claims, order, page_size, page).select(
        "claim_id", "row_no", "page_no", *output_columns
    )


def filter_claims_by_billables(
    spark: SparkSession,
    source: str,
    *,
    billed: Mapping[str, Sequence[str]] = COMMON_BILLABLES,
    has_attachments: bool | None = False,
) -> DataFrame:
    """Find claims that bill at least one listed code of each kind in ``billed``, by default without attachments."""
    claim_filter = ClaimFilter(billed=billed, has_attachments=has_attachments)
    return _find_current_claims(spark, source, claim_filter).select(
        "claim_id", "matched_codes"
    )


def filter_claims_by_extension(
    spark: SparkSession, source: str, *, fragment: dict = FLAGGED_ON_MOBILE
) -> DataFrame:
    """Find claims whose free-form JSON extension contains ``fragment``."""
    return _find_current_claims(spark, source, ClaimFilter(extension=fragment)).select(
        "claim_id", "code", "json_ext"
    )


def status_counts(
    spark: SparkSession,
    source: str,
    *,
    wanted: ClaimFilter = OUTPATIENT_QUEUE,
    statuses: Sequence[int] = QUEUE_STATUSES,
) -> DataFrame:
    """Count matching claims in each of the given statuses, for the work-queue dashboard."""
    return search.count_by_status(_find_current_claims(spark, source, wanted), statuses)


def diagnosis_outliers(
    spark: SparkSession,
    source: str,
    *,
    variance_pct: int = 50,
    as_of: date = AS_OF,
    keep_unseen: bool = False,
) -> DataFrame:
    """Find claims whose claimed amount far exceeds the past year's average approved amount for their diagnosis."""
    tables = Tables(spark, source)
    return search.find_diagnosis_outliers(
        tables.current("claims"), tables, variance_pct, as_of, keep_unseen
    )


def search_attachments(
    spark: SparkSession,
    source: str,
    *,
    equal: Mapping[str, object] = FILE_ATTACHMENTS,
    containing: Mapping[str, str] = PDF_INVOICES,
    attached_from: date | None = _DEFAULT_START_DATE,
    attached_to: date | None = None,
    claims: ClaimFilter | None = None,
) -> DataFrame:
    """Search the attachments of current claims by metadata, and include attachment counts per claim."""
    matching_claims = _find_current_claims(spark, source, claims or ClaimFilter())
    return search.search_attachments(
        matching_claims, equal, containing, (attached_from, attached_to)
    )


def visible_claims(spark: SparkSession, source: str) -> DataFrame:
    """Apply the access rules and count the claims visible to each login."""
    tables = Tables(spark, source)
    return access.summarise_visibility(tables.current("claims"), tables)


def claims_of_login(spark: SparkSession, source: str, *, staff_id: int) -> DataFrame:
    """Return the current claims visible to the given login."""
    tables = Tables(spark, source)
    login = access.get_active_logins(tables).where(F.col("staff_id") == staff_id)
    return access.claims_visible_to(tables.current("claims"), login, tables)


def same_diagnosis_claims(
    spark: SparkSession, source: str, *, probes: DataFrame | None = None
) -> DataFrame:
    """List all claims with the same patient and diagnosis as an entered claim, oldest first.

    ``probes`` overrides the lookup keys with a DataFrame of ``insuree_number`` and ``diagnosis_code``.
    """
    tables = Tables(spark, source)
    keyed_claims = lookups.with_insuree_diagnosis_key(tables.current("claims"), tables)
    if probes is None:
        probes = keyed_claims.where(f"status = {ClaimStatus.ENTERED}")
    return lookups.same_diagnosis_claims(keyed_claims, probes)


def lookup_insurees(
    spark: SparkSession, source: str, *, probes: DataFrame | None = None
) -> DataFrame:
    """Look up the name for each claim's insuree number, and the insuree's home facility as of the filing date.

    ``probes`` overrides the lookup keys with a DataFrame of ``insuree_number`` and ``date_claimed``.
    """
    tables = Tables(spark, source)
    if probes is None:
        probes = tables.current("claims").join(tables["insurees"], "insuree_id")
    lookup_keys = probes.select("insuree_number", "date_claimed").dropna().distinct()
    return lookups.lookup_insurees(lookup_keys, tables["insurees"], "date_claimed")


def search_officers(
    spark: SparkSession,
    source: str,
    *,
    terms: Sequence[str] = ("eo01", "VOR", "É", "%"),
) -> DataFrame:
    """For each search term, find feedback officers by substring match on code or name."""
    return lookups.search_officers(Tables(spark, source)["staff"], terms)


def _find_current_claims(
    spark: SparkSession, source: str, wanted: ClaimFilter
) -> DataFrame:
    tables = Tables(spark, source)
    return search.filter_claims(tables.current("claims"), wanted, tables)
