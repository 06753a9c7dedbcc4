"""Resolve codes and check entry rules for JSON and XML claim forms.

A *form* is a request whose ``body`` follows the ``payloads.CLAIM_FORM`` schema or its detailed variant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import total
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import ASKED_VALUE, claimed_value
from claimloom.operators.core.grouping import join_summary, first_row_per_key
from claimloom.rules import Rules
from claimloom.sources.payloads import CLAIM_DETAILS, LAB_DETAILS, XML_LINE_TAGS
from claimloom.sources.tables import Tables

EXTRA_DIAGNOSES = tuple(f"diagnosis_{number}_id" for number in range(1, 5))

UNREADABLE = "body IS NULL"
UNKNOWN_CODE = "insuree_id IS NULL OR facility_id IS NULL OR diagnosis_id IS NULL OR size(unknown_kinds) > 0"

_CODE_KEY = ["code_table", "kind", "code"]

# Maps each id column in the form header to the ``_CODE_KEY`` values used to look it up.
_HEADER_CODES = {
    "facility_id": ("facilities", "facility", "body.facility_code"),
    "admin_id": ("staff", "admin", "body.admin_code"),
    "diagnosis_id": ("medical_codes", "diagnosis", "body.diagnosis_code"),
    **{
        name: ("medical_codes", "diagnosis", f"get(body.extra_diagnoses, {index})")
        for index, name in enumerate(EXTRA_DIAGNOSES)
    },
}
REFERRAL_CODES = {
    "refer_from_id": ("facilities", "facility", "body.refer_from_code"),
    "refer_to_id": ("facilities", "facility", "body.refer_to_code"),
}

_HAS_LAB_DETAILS = " OR ".join(f"{name} IS NOT NULL" for name in LAB_DETAILS)
_EMPTY_COMPONENTS = """CAST(array() AS ARRAY<STRUCT<kind: STRING, code: STRING,
    qty_provided: DECIMAL(18,2), qty_asked: DECIMAL(18,2), price_asked: DECIMAL(18,2)>>)"""


def normalise_components(components: str) -> str:
    """Return SQL that maps a request's components to their stored field names. An empty array becomes null."""
    component_expr = "struct(c.kind, c.code, c.qty_provided, c.qty_asked AS qty_displayed, c.price_asked)"
    return f"IF(size({components}) = 0, NULL, transform({components}, c -> {component_expr}))"


def has_detailed_schema(forms: DataFrame) -> bool:
    """Return whether the forms were parsed with the detailed schema."""
    return set(CLAIM_DETAILS) <= set(forms.schema["body"].dataType.names)


def too_many_diagnoses(rules: Rules) -> str:
    """Return a SQL predicate for forms with more extra diagnoses than the scheme allows."""
    return f"size(body.extra_diagnoses) > {rules.max_extra_diagnoses}"


def lacks_explanation(rules: Rules) -> str:
    """Return a SQL predicate for resolved forms that bill a service quantity above one without an explanation."""
    kinds = "'service', 'lab'" if rules.explain_lab_quantities else "'service'"
    return f"exists(lines, l -> l.kind IN ({kinds}) AND l.qty_provided > 1 AND coalesce(l.explanation, '') = '')"


def xml_to_forms(requests: DataFrame) -> DataFrame:
    """Convert parsed XML claims to forms, keeping the sender-supplied total as ``body.total``."""
    line_arrays = ", ".join(
        f"""transform(body.{tag}s.{tag}, l -> struct(
            '{kind}' AS kind, l.{tag}Code AS code, STRING(NULL) AS explanation, INT(NULL) AS line_no,
            l.{tag}Quantity AS qty_provided, coalesce(l.{tag}Price, 0) AS price_asked,
            {_EMPTY_COMPONENTS} AS components))"""
        for kind, tag in XML_LINE_TAGS.items()
    )
    form_struct = f"""struct(
        d.ClaimCode AS code, d.CHFID AS insuree_number, d.HFCode AS facility_code, d.ICDCode AS diagnosis_code,
        d.ClaimAdmin AS admin_code, d.VisitType AS visit_type, d.GuaranteeNo AS guarantee,
        d.Comment AS explanation, d.StartDate AS date_from, d.ClaimDate AS date_claimed, d.EndDate AS date_to,
        array(d.ICDCode1, d.ICDCode2, d.ICDCode3, d.ICDCode4) AS extra_diagnoses, d.Total AS total,
        concat({line_arrays}) AS lines)"""
    return (
        requests.withColumns(columns(d="body.Details"))
        .withColumns(columns(body=f"IF(body IS NULL, NULL, {form_struct})"))
        .drop("d")
    )


def resolve_forms(forms: DataFrame, tables: Tables) -> DataFrame:
    """Resolve each form's codes to ids. An id is null if its code matches no current row.

    The form's lines move to ``lines``, with their ``billable_id``, and are aggregated into ``claimed``,
    ``unknown_kinds`` (kinds with an unresolved line) and ``over_maximum`` (any line exceeds its maximum quantity).
    The extra fields of a detailed form are added under the corresponding claim and line column names.
    """
    insurees = (
        tables.current("insurees")
        .where("insuree_number IS NOT NULL")
        .groupBy("insuree_number")
        .agg(*aliased_exprs(insuree_id="min(insuree_id)"))
    )
    detail_cols = (
        [f"body.{name}" for name in CLAIM_DETAILS] if has_detailed_schema(forms) else []
    )
    resolved = _resolve_codes(forms, tables).selectExpr(
        "*", "body.insuree_number", *detail_cols
    )
    return join_summary(resolved, insurees, ["insuree_number"]).drop("insuree_number")


def build_code_lookup(tables: Tables) -> DataFrame:
    """Build a lookup from ``code_table``, ``kind`` and ``code`` to ``code_id``, with billable pricing and limits."""
    medical = tables.current("medical_codes").selectExpr(
        "'medical_codes' AS code_table",
        "kind",
        "code",
        "code_id",
        "price AS catalogue_price",
        "manual_price",
        "maximum_qty",
    )
    staff = tables.current("staff").selectExpr(
        "'staff'", "staff_role", "code", "staff_id"
    )
    facilities = tables.current("facilities").selectExpr(
        "'facilities'", "'facility'", "code", "facility_id"
    )
    non_medical = staff.union(facilities).toDF(*_CODE_KEY, "code_id")
    return first_row_per_key(
        medical.unionByName(non_medical, allowMissingColumns=True), _CODE_KEY, "code_id"
    )


def _resolve_codes(forms: DataFrame, tables: Tables) -> DataFrame:
    """Resolve all header and line codes in a single join by exploding each form into one row per code."""
    header_lookups, line_details = _HEADER_CODES, ""
    if has_detailed_schema(forms):
        header_lookups = header_lookups | REFERRAL_CODES
        line_details = (
            f", IF({_HAS_LAB_DETAILS}, struct({', '.join(LAB_DETAILS)}), NULL) AS lab"
        )
    header_codes = ", ".join(
        f"struct('{table}' AS code_table, '{kind}' AS kind, {code} AS code, NULL AS line)"
        for table, kind, code in header_lookups.values()
    )
    line_codes = "transform(body.lines, l -> struct('medical_codes' AS code_table, l.kind, l.code, l AS line))"
    codes = f"concat(array({header_codes}), coalesce({line_codes}, array()))"
    # Keep the remaining form fields on the first exploded row only, to avoid duplicating a large payload per code.
    form_struct = F.struct(
        *(name for name in forms.columns if name not in ("request_id", "body")),
        F.col("body").dropFields("lines").alias("body"),
    )
    line_struct = f"""struct(place - {len(header_lookups)} AS position, kind, code_id AS billable_id,
        line_no, qty_provided, price_asked, explanation, {normalise_components("components")} AS components,
        manual_price, catalogue_price{line_details})"""
    agg_exprs = {
        **{
            name: f"max(code_id) FILTER (WHERE place = {index})"
            for index, name in enumerate(header_lookups)
        },
        "lines": "sort_array(collect_list(stored_line))",
        "claimed": total(claimed_value(ASKED_VALUE), where="stored_line IS NOT NULL"),
        "unknown_kinds": "collect_set(IF(code_id IS NULL, stored_line.kind, NULL))",
        "over_maximum": "count_if(maximum_qty <> 0 AND qty_provided > maximum_qty DIV 1) > 0",
    }
    return (
        forms.select(
            "request_id",
            form_struct.alias("form"),
            F.expr(f"posexplode({codes}) AS (place, coded)"),
        )
        .selectExpr(
            "request_id",
            "IF(place = 0, form, NULL) AS form",
            "place",
            "coded.* EXCEPT (line)",
            "coded.line.* EXCEPT (kind, code)",
        )
        .join(build_code_lookup(tables), _CODE_KEY, "left")
        .selectExpr(
            "*",
            f"IF(place < {len(header_lookups)}, NULL, {line_struct}) AS stored_line",
        )
        .groupBy("request_id")
        .agg(*aliased_exprs(form="any_value(form, true)", **agg_exprs))
        .selectExpr("request_id", "form.*", *agg_exprs)
    )
