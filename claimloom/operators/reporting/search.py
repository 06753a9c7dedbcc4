"""Claim search: filtering, sorting and pagination."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_, ge, le, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.documents import json_contains
from claimloom.functions.money import ratio
from claimloom.functions.sql import literal, aliased_exprs
from claimloom.functions.text import ascii_lower
from claimloom.operators.adjudication.context import BILLABLE_KEY, billables
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import with_global_row_number
from claimloom.operators.reporting.labels import build_diagnosis_lookup
from claimloom.sources.tables import Tables

Condition = Column | str

# Maps each related-record filter to (table name, primary key expression, foreign key on the claim).
_RELATED_TABLES = {
    "facility": ("facilities", "facility_id", "facility_id"),
    "insuree": ("insurees", "insuree_id", "insuree_id"),
    "admin": ("staff", "staff_id", "admin_id"),
    "diagnosis": (
        "medical_codes",
        "IF(kind = 'diagnosis', code_id, NULL)",
        "diagnosis_id",
    ),
}


@dataclass(frozen=True)
class ClaimFilter:
    """Claim search criteria, combined with AND. Unset criteria are ignored; a null result does not match.

    Attributes:
        status: Required status. Cannot be combined with ``statuses``.
        statuses: Allowed statuses.
        equal: Exact values by column.
        between: Inclusive ``(low, high)`` bounds by column; either may be None.
        code: Full claim code, ignoring ASCII case.
        code_prefix: Prefix of the claim code, ignoring ASCII case.
        code_part: Substring of the claim code, ignoring ASCII case.
        excluded_code: Exact claim code to exclude.
        restored_only: Match only claims that replace a rejected claim.
        has_attachments: Whether the claim must or must not have attachments, including closed ones.
        extension: JSON fragment that ``json_ext`` must contain.
        billed: Billable codes by kind. The claim must bill at least one code of every kind listed.
        where: Additional condition on the claim's columns.
        facility: Condition on the columns of the claim's facility.
        insuree: Condition on the columns of the claim's insuree.
        admin: Condition on the columns of the claim's administrator.
        diagnosis: Condition on the columns of the claim's main diagnosis.
    """

    status: int | None = None
    statuses: Sequence[int] | None = None
    equal: Mapping[str, object] = field(default_factory=dict)
    between: Mapping[str, tuple[object, object]] = field(default_factory=dict)
    code: str | None = None
    code_prefix: str | None = None
    code_part: str | None = None
    excluded_code: str | None = None
    restored_only: bool = False
    has_attachments: bool | None = None
    extension: dict | None = None
    billed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    where: Condition | None = None
    facility: Condition | None = None
    insuree: Condition | None = None
    admin: Condition | None = None
    diagnosis: Condition | None = None

    def __post_init__(self) -> None:
        if self.status is not None and self.statuses is not None:
            raise ValueError("give either one status or a list of statuses, not both")


def filter_claims(
    claims: DataFrame, criteria: ClaimFilter, tables: Tables
) -> DataFrame:
    """Return each claim matching ``criteria`` once. Filtering on billables adds a ``matched_codes`` column."""
    claims = claims.where(reduce(and_, _claim_column_conditions(criteria), F.lit(True)))
    if criteria.where is not None:
        claims = claims.where(criteria.where)
    for name, (table, primary_key, foreign_key) in _RELATED_TABLES.items():
        if (condition := getattr(criteria, name)) is not None:
            matching_keys = (
                tables[table]
                .where(condition)
                .selectExpr(f"{primary_key} AS {foreign_key}")
            )
            claims = claims.join(matching_keys, foreign_key, "left_semi")
    if criteria.billed:
        claims = claims.join(
            _find_claims_with_billables(criteria.billed, tables), "claim_id"
        )
    return claims


def paginate(
    claims: DataFrame, order_by: Sequence[str], page_size: int, page: int | None = None
) -> DataFrame:
    """Add ``row_no`` and ``page_no``, and filter to ``page`` if it is given.

    ``order_by`` lists column names, with a leading minus for descending. Nulls sort last; ``claim_id`` breaks ties.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("pages are numbered from 1 and hold at least one row")
    sort_keys = [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]
    sort_keys.append(F.asc("claim_id"))
    if page is not None:
        claims = claims.orderBy(*sort_keys).limit(page * page_size)
    paginated = with_global_row_number(claims, sort_keys, "row_no").selectExpr(
        "*", f"(row_no - 1) DIV {page_size} + 1 AS page_no"
    )
    return paginated if page is None else paginated.where(F.col("page_no") == page)


def count_by_status(claims: DataFrame, statuses: Sequence[int]) -> DataFrame:
    """Count claims per requested status, defaulting to 0. ``row_no`` follows first occurrence in ``statuses``."""
    distinct_statuses = [int(status) for status in dict.fromkeys(statuses)]
    counts = (
        claims.where(F.col("status").isin(distinct_statuses))
        .groupBy("status")
        .agg(*aliased_exprs(claim_count="count(*)"))
    )
    return (
        claims.sparkSession.tvf.posexplode(F.lit(distinct_statuses).cast("array<int>"))
        .selectExpr("col AS status", "pos + 1 AS row_no")
        .join(counts, "status", "left")
        .fillna(0)
    )


def find_diagnosis_outliers(
    claims: DataFrame,
    tables: Tables,
    variance_pct: int | Decimal,
    as_of: date,
    keep_without_baseline: bool,
) -> DataFrame:
    """Return claims whose claimed amount exceeds their diagnosis baseline by more than ``variance_pct`` percent.

    The baseline is the mean approved amount of claims filed after ``as_of`` minus 12 months. A variance of 0
    disables the filter. ``keep_without_baseline`` also keeps claims whose diagnosis has no baseline.
    """
    claims_with_diagnosis = claims.join(build_diagnosis_lookup(tables), "diagnosis_id")
    baseline_stats = (
        claims_with_diagnosis.where(
            f"approved IS NOT NULL AND date_claimed > add_months({literal(as_of)}, -12)"
        )
        .groupBy("diagnosis_code")
        .agg(*aliased_exprs(approved_sum="sum(approved)", approved_count="count(*)"))
    )
    candidates = join_summary(claims_with_diagnosis, baseline_stats, ["diagnosis_code"])
    if variance_pct:
        exceeds_threshold = f"claimed * approved_count * 100 > approved_sum * (100 + {literal(variance_pct)})"
        candidates = candidates.where(
            f"{exceeds_threshold} OR ({keep_without_baseline} AND approved_count IS NULL)"
        )
    mean_expr = ratio("approved_sum", "approved_count")
    return candidates.selectExpr(
        "claim_id", "diagnosis_code", "claimed", f"{mean_expr} AS mean_approved"
    )


def search_attachments(
    claims: DataFrame,
    exact_values: Mapping[str, object],
    substrings: Mapping[str, str],
    date_range: tuple[date | None, date | None],
) -> DataFrame:
    """Return matching file names and attachment counts for each claim with a matching current attachment.

    Fields in ``exact_values`` must match exactly. Fields in ``substrings`` must contain the text, ignoring ASCII case.
    """

    def is_match(attachment: Column) -> Column:
        conditions = _range_conditions(attachment["attached_on"], *date_range)
        conditions += [
            attachment[name] == F.lit(value) for name, value in exact_values.items()
        ]
        for name, text in substrings.items():
            conditions.append(
                ascii_lower(attachment[name]).contains(ascii_lower(F.lit(text)))
            )
        return reduce(and_, conditions, F.lit(True))

    current_attachments = F.expr(
        "filter(attachments, a -> a IS NOT NULL AND a.validity_to IS NULL)"
    )
    filenames = F.transform(
        F.filter(current_attachments, is_match),
        lambda a: F.coalesce(a["filename"], F.lit("")),
    )
    return claims.where(F.exists(current_attachments, is_match)).select(
        "claim_id",
        filenames.alias("filenames"),
        F.size(current_attachments).alias("current_count"),
        F.size(F.array_compact("attachments")).alias("version_count"),
    )


def _range_conditions(value: Column, low: object, high: object) -> list[Column]:
    return [
        compare(value, F.lit(bound))
        for compare, bound in ((ge, low), (le, high))
        if bound is not None
    ]


def _claim_column_conditions(criteria: ClaimFilter) -> list[Column]:
    code_lower = ascii_lower("code")
    condition_builders = {
        "status": lambda status: F.col("status") == int(status),
        "statuses": lambda statuses: F.col("status").isin(
            [int(status) for status in statuses]
        ),
        "code": lambda text: code_lower == ascii_lower(F.lit(text)),
        "code_prefix": lambda text: code_lower.startswith(ascii_lower(F.lit(text))),
        "code_part": lambda text: code_lower.contains(ascii_lower(F.lit(text))),
        "excluded_code": lambda text: F.col("code") != text,
        "restored_only": lambda enabled: F.col("restored_from_id").isNotNull()
        | F.lit(not enabled),
        "has_attachments": lambda expected: F.expr(
            "exists(attachments, a -> a IS NOT NULL) IS TRUE"
        )
        == expected,
        "extension": lambda fragment: json_contains("json_ext", fragment),
    }
    return [
        *(F.col(name) == F.lit(value) for name, value in criteria.equal.items()),
        *(
            condition
            for name, (low, high) in criteria.between.items()
            for condition in _range_conditions(F.col(name), low, high)
        ),
        *(
            build(value)
            for name, build in condition_builders.items()
            if (value := getattr(criteria, name)) is not None
        ),
    ]


def _find_claims_with_billables(
    codes_by_kind: Mapping[str, Sequence[str]], tables: Tables
) -> DataFrame:
    conditions = [
        (F.col("kind") == kind) & F.col("billable_code").isin(list(codes))
        for kind, codes in codes_by_kind.items()
    ]
    return (
        tables["claim_lines"]
        .join(
            billables(tables.lookup("medical_codes")).where(reduce(or_, conditions)),
            BILLABLE_KEY,
        )
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                matched_codes="sort_array(collect_set(billable_code))",
                kinds="size(collect_set(kind))",
            )
        )
        .where(f"kinds = {len(codes_by_kind)}")
        .drop("kinds")
    )
