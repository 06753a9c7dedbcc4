"""Jobs that generate printable reports and claim documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.core.ordering import with_global_row_number
from claimloom.operators.core.requests import get_pending_deliveries
from claimloom.operators.reporting import activity, documents
from claimloom.operators.reporting.scope import WHOLE_SCHEME, Scope
from claimloom.operators.reporting.statements import (
    statement_sort_order,
    get_statement_claims,
    get_statement_lines,
    compute_statement_totals,
)
from claimloom.plans.defaults import REPORT_END, REPORT_START
from claimloom.sources.outputs import JobOutput, publish
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables


def claims_overview_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END,
    scope: Scope = WHOLE_SCHEME,
) -> DataFrame:
    """List the items and services of all claims in a period, numbered in print order.

    Writes and returns ``overview_lines``, and writes the grand totals to ``overview_footer``.
    """
    tables = Tables(spark, source)
    claims = materialize(
        get_statement_claims(tables, start, end, scope, patient="insuree_number")
    )
    with JobOutput(tables, output, "claims_overview_report") as job:
        job.replace("overview_footer", compute_statement_totals(claims, tables))
        lines = get_statement_lines(claims, tables).drop("insuree_id")
        sort_order = statement_sort_order("date_claimed", "insuree_number", "code")
        job.replace(
            "overview_lines", with_global_row_number(lines, sort_order, "row_no")
        )
    leading_columns = ("kind", "line_id", "row_no")
    return job.read("overview_lines").selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def claim_history_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END,
    scope: Scope = WHOLE_SCHEME,
    insurees: DataFrame | None = None,
) -> DataFrame:
    """Build claim history statements for current insurees, optionally filtered by a DataFrame of ``insuree_id``.

    Writes the detail rows in statement order to ``history_lines``; writes and returns ``history_totals``.
    """
    tables = Tables(spark, source)
    claims = get_statement_claims(
        tables, start, end, scope, patient="insuree_id"
    ).where("insuree_current")
    claims = materialize(
        claims if insurees is None else claims.join(insurees, "insuree_id", "left_semi")
    )
    claim_codes_expr = "sort_array(collect_list(struct(date_claimed, code))).code"
    with JobOutput(tables, output, "claim_history_report") as job:
        sort_order = statement_sort_order("insuree_id", "date_claimed", "code")
        job.replace(
            "history_lines", get_statement_lines(claims, tables).orderBy(*sort_order)
        )
        totals = compute_statement_totals(
            claims,
            tables,
            ["insuree_id", "insuree_number"],
            claim_codes=claim_codes_expr,
        )
        job.replace("history_totals", totals)
    return job.read("history_totals")


def referral_report(
    spark: SparkSession,
    source: str,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END,
    scope: Scope = WHOLE_SCHEME,
) -> DataFrame:
    """Count each health centre's or dispensary's own claims and its insurees' referral visits to other facilities."""
    return activity.referral_report(Tables(spark, source), start, end, scope)


def operational_indicators_report(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2024,
    month: int | None = None,
    quarter: int | None = None,
    scope: Scope = WHOLE_SCHEME,
) -> DataFrame:
    """Report claims, rejections and payments by region, month, facility and product, with subtotals.

    Covers the whole year unless ``month`` or ``quarter`` is given. ``quarter`` takes precedence over ``month``.
    """
    months = activity.reporting_months(year, month, quarter)
    return activity.compute_operational_indicators(
        Tables(spark, source), year, months, scope
    )


def approved_by_facility(spark: SparkSession, source: str) -> DataFrame:
    """Count valuated claims and sum their approved amounts per facility."""
    tables = Tables(spark, source)
    return activity.approved_by_facility(tables.current("claims"), tables["facilities"])


def claim_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per current claim and return the main fields read back from the output."""
    tables = Tables(spark, source)
    claim_docs = documents.claim_documents(
        tables.current("claims"),
        tables["claim_lines"],
        get_pending_deliveries(tables),
        tables,
    )
    return publish(tables, output, "claim_documents", claim_docs, "json").selectExpr(
        "claim_id",
        "code",
        "facility_code",
        "insuree_name",
        "diagnoses",
        "transform(billed, l -> struct(l.kind, l.code, l.qty_provided, l.price_asked)) AS billed",
        "return_types",
        "pending_request_id",
    )
