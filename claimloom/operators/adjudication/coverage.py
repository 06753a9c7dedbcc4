"""Resolve the policies and benefits that cover a claim and its lines.

An *enrollment* (the ``place`` column) is a current insuree's current membership in an in-force policy of their
family. A *candidate* is an enrollment under which a line could be paid: it covers the line's benefit date, and
its product has a benefit for the line. Enrollments are aggregated by date and product before being joined to
lines, so an insuree may have any number of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.codes import COUNTED_CATEGORIES, RejectionReason
from claimloom.functions.dates import (
    IS_CURRENT,
    FIRST_VALID_DAY,
    LAST_VALID_DAY,
    is_adult,
)
from claimloom.functions.sql import columns, first_match, null_as_false, aliased_exprs
from claimloom.operators.adjudication.context import build_visits
from claimloom.operators.core.grouping import join_summary, first_row_per_key
from claimloom.sources.tables import Tables

# A membership is in force where its period overlaps the policy's, if the policy is active (2) or expired (8).
_IN_FORCE = "(policy_status IN (2, 8) AND policy_start <= policy_expiry AND member_start <= member_expiry)"
_FIRST_DAY = "greatest(policy_start, member_start)"
_LAST_DAY = "least(policy_expiry, member_expiry)"

# Point-in-time coverage: the dates on which a membership version was both in force and the valid record.
_RECORDED_COVERAGE = f"""IF({_IN_FORCE}, struct(greatest({_FIRST_DAY}, {FIRST_VALID_DAY}) AS first_day,
    least({_LAST_DAY}, {LAST_VALID_DAY}) AS last_day), NULL)"""
_COVERS_TARGET_DATE = "target_date BETWEEN recorded.first_day AND recorded.last_day"

_IS_ENROLLMENT = f"family_id = own_family_id AND {IS_CURRENT} AND {_IN_FORCE}"

# A coverage ``period`` is keyed by its date range, clipped to the range of the visits being processed. Periods
# with the same key contain the same visits, so only the one with the lowest remaining limit matters.
_PERIOD_KEY = f"concat(unix_date(greatest(member_start, first_visit)), '/', unix_date(least({_LAST_DAY}, last_visit)))"
_ENROLLMENT = f"""struct(product_id, {_FIRST_DAY} AS first_day, member_start AS cover_start, {_LAST_DAY} AS cover_end,
    period, IF(policy_stage = 'N' OR member_start > policy_start, member_start, NULL) AS new_since)"""

# Salt the join key with a week-based bucket (``lane``) to spread a skewed insuree across many tasks.
_N_SALT_BUCKETS = 64

# Items are evaluated on the first day of a stay, all other lines on the last.
BENEFIT_DAY = "IF(kind = 'item', date_from, target_date)"


def product_benefit(product_id: str) -> str:
    """Return SQL for a product's benefit for the line's billable, or null if none. Requires ``with_benefits``."""
    return f"get(benefits, INT(array_position(benefit_products, {product_id})) - 1)"


def benefit_term_by_age(benefit: str, term_template: str, day: str) -> str:
    """Return SQL that selects a benefit's adult or child term by the patient's age on ``day``.

    The ``{age}`` placeholder in ``term_template`` is replaced with ``adult`` or ``child``.
    """
    return f"IF({is_adult(day)}, {benefit}.{term_template.format(age='adult')}, {benefit}.{term_template.format(age='child')})"


def product_term(product_id: str, term: str) -> str:
    """Return SQL for a term of the product's benefit for a line, by the patient's age on the benefit date."""
    return benefit_term_by_age(
        product_benefit(product_id), f"{term}_{{age}}", BENEFIT_DAY
    )


def _salt_bucket(day: str) -> str:
    return f"INT(pmod(unix_date({day}) DIV 7, {_N_SALT_BUCKETS}))"


def _covers_day(day: str) -> str:
    return f"{day} BETWEEN place.first_day AND place.cover_end"


_LINE_COVERAGES = "IF(kind = 'item', first_covers, last_covers)"

# Predicates on a line's candidates. The line must already have its patient, coverage and benefit columns.
HAS_CANDIDATE = null_as_false(
    f"arrays_overlap({_LINE_COVERAGES}.product_id, benefit_products)"
)
IN_WAITING_PERIOD = null_as_false(
    f"exists({_LINE_COVERAGES}, c -> {BENEFIT_DAY} < add_months(c.new_since, {product_term('c.product_id', 'waiting')}))"
)


def get_memberships(
    visits: DataFrame, tables: Tables, in_order: bool = False
) -> DataFrame:
    """Return the membership rows relevant to the visits, with ``place`` populated for enrollments.

    Period keys are only needed when visits are processed ``in_order`` and count towards shared limits.
    """
    visit_aggs = aliased_exprs(
        first_visit="min(least(date_from, target_date))",
        last_visit="max(greatest(date_from, target_date))",
        lanes=f"bit_or(shiftleft(1L, {_salt_bucket('date_from')}) | shiftleft(1L, {_salt_bucket('target_date')}))",
    )
    families = tables.current("insurees").selectExpr(
        "insuree_id", "family_id AS own_family_id"
    )
    patients = (
        visits.groupBy("insuree_id")
        .agg(*visit_aggs)
        .join(families, "insuree_id", "left")
    )
    return (
        join_summary(tables["policy_members"], patients, ["insuree_id"], "inner")
        .where("member_start <= last_visit AND member_expiry >= first_visit")
        .withColumns(columns(period=_PERIOD_KEY if in_order else "''"))
        .selectExpr("*", f"IF({_IS_ENROLLMENT}, {_ENROLLMENT}, NULL) AS place")
    )


def with_coverage(visits: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add coverage columns to each visit from the insuree's memberships.

    ``offers`` lists each product with point-in-time coverage on the target date, with its lowest policy ID.
    ``first_covers`` and ``last_covers`` list each product with an enrollment on the start date and target date
    respectively, with the start of its latest new coverage. ``periods`` lists the periods containing the target
    date. A visit is ``insured`` if it has an offer or a current membership spans the whole stay. Visits are
    deduplicated by dates and memberships by terms before the join, so its size is bounded by the distinct dates.
    """
    stay_key = ["insuree_id", "date_from", "target_date"]
    membership_terms = (
        memberships.withColumns(
            columns(current=IS_CURRENT, recorded=_RECORDED_COVERAGE)
        )
        .groupBy(
            "insuree_id",
            "lanes",
            "product_id",
            "member_start",
            "member_expiry",
            "current",
            "recorded",
            "place",
        )
        .agg(*aliased_exprs(policy_id="min(policy_id)"))
    )

    def build_coverage_expr(day: str) -> str:
        new_since = f"max(place.new_since) FILTER (WHERE {_covers_day(day)})"
        return f"IF(bool_or({_covers_day(day)}), struct(product_id, {new_since} AS new_since), NULL)"

    overlaps_stay = "member_start <= greatest(date_from, target_date) AND member_expiry >= least(date_from, target_date)"
    product_aggs = aliased_exprs(
        policy_id=f"min(IF({_COVERS_TARGET_DATE}, policy_id, NULL))",
        holds_stay="bool_or(current AND member_start <= date_from AND member_expiry >= target_date)",
        first_cover=build_coverage_expr("date_from"),
        last_cover=build_coverage_expr("target_date"),
        periods="collect_set(IF(target_date BETWEEN place.cover_start AND place.cover_end, place.period, NULL))",
    )
    stay_aggs = aliased_exprs(
        insured="bool_or(policy_id IS NOT NULL OR holds_stay)",
        offers="collect_list(IF(policy_id IS NULL, NULL, struct(product_id, policy_id)))",
        first_covers="collect_list(first_cover)",
        last_covers="collect_list(last_cover)",
        periods="array_distinct(flatten(collect_list(periods)))",
    )
    coverage = (
        _salted_membership_join(
            visits.select(*stay_key).distinct(),
            "target_date",
            membership_terms,
            overlaps_stay,
        )
        .groupBy(*stay_key, "product_id")
        .agg(*product_aggs)
        .groupBy(*stay_key)
        .agg(*stay_aggs)
    )
    return join_summary(visits, coverage, stay_key)


def with_claim_errors(visits: DataFrame) -> DataFrame:
    """Add the ``claim_errors`` array and the resulting ``line_reason``. Requires patient and coverage columns."""
    filed_early = "date_claimed < date_from"
    errors = f"""IF({filed_early}, array({RejectionReason.DATES}), array_compact(array(
        IF(insuree_closed, {RejectionReason.INSUREE}, NULL), IF(insured, NULL, {RejectionReason.NO_COVER}))))"""
    reason = first_match(
        {
            RejectionReason.DATES: filed_early,
            RejectionReason.INSUREE: "insuree_closed OR insured IS NOT TRUE",
        }
    )
    return visits.selectExpr(
        "*", f"{errors} AS claim_errors", f"{reason} AS line_reason"
    )


def covering_policies(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per claim and covering policy, using a point-in-time join on the claim's target date."""
    visit_key = ["insuree_id", "target_date"]
    coverage_cols = [
        "policy_id",
        "membership_id",
        "product_id",
        "cover_start",
        "cover_end",
    ]
    spans = members.withColumns(
        columns(
            recorded=_RECORDED_COVERAGE, cover_start="member_start", cover_end=_LAST_DAY
        )
    )
    distinct_spans = first_row_per_key(
        spans.select("insuree_id", "recorded", *coverage_cols),
        ["insuree_id", "policy_id", "recorded"],
        "membership_id",
    )
    visits = build_visits(claims).select("claim_id", *visit_key)
    coverage = _join_on_insuree(
        visits.select(*visit_key).distinct(), distinct_spans, _COVERS_TARGET_DATE
    ).select(*visit_key, *coverage_cols)
    policies = first_row_per_key(coverage, [*visit_key, "policy_id"], "membership_id")
    return visits.join(policies, visit_key).drop(*visit_key, "membership_id")


def with_benefits(billed_lines: DataFrame, tables: Tables) -> DataFrame:
    """Add every product's benefit for the line's billable. Use ``product_benefit`` to look one up."""
    max_no_fields = ", ".join(
        f"max_no_{category.lower()} AS {category}" for category in COUNTED_CATEGORIES
    )
    benefit_expr = "struct(position, product_id, product_current, max_nos, entry.* EXCEPT (kind, code, validity_to))"
    benefits_by_billable = (
        tables.lookup("products")
        .selectExpr(
            "product_id",
            f"{IS_CURRENT} AS product_current",
            f"struct({max_no_fields}) AS max_nos",
            "posexplode(benefits) AS (position, entry)",
        )
        .where("entry.validity_to IS NULL")
        .selectExpr(
            "entry.kind", "entry.code AS billable_code", f"{benefit_expr} AS benefit"
        )
        .groupBy("kind", "billable_code")
        .agg(*aliased_exprs(benefits="sort_array(collect_list(benefit))"))
        .selectExpr("*", "benefits.product_id AS benefit_products")
    )
    return billed_lines.join(benefits_by_billable, ["kind", "billable_code"], "left")


def join_candidate_memberships(
    billed_lines: DataFrame, memberships: DataFrame, tables: Tables, limit_expr: str
) -> DataFrame:
    """Return one row per billed line and candidate ``membership_id`` that has a limit. Requires patient columns.

    ``limit_expr`` is a SQL expression evaluated for the product in ``offered_by``. Candidates with a null or
    negative limit are dropped.
    """
    line_products = (
        with_benefits(billed_lines, tables)
        .selectExpr("*", "explode(array_distinct(benefit_products)) AS offered_by")
        .selectExpr("* EXCEPT (benefits, benefit_products)", f"{limit_expr} AS limit")
        .where("limit >= 0")
    )
    enrollments = memberships.select("insuree_id", "lanes", "membership_id", "place")
    return _salted_membership_join(
        line_products,
        BENEFIT_DAY,
        enrollments,
        f"offered_by = place.product_id AND {_covers_day(BENEFIT_DAY)}",
    )


def check_benefits(
    billed_lines: DataFrame, visits: DataFrame, tables: Tables
) -> DataFrame:
    """Return each line's candidate count, earliest eligible policy, rejection reason and waiting period end."""
    visit_days = visits.selectExpr(
        "insuree_id", "explode(array(date_from, target_date)) AS day"
    ).distinct()
    day_key = ["insuree_id", "day"]
    # add_months can map up to four month-end dates to the same date, so any of the first four starts may rank first.
    earliest_starts = (
        "slice(sort_array(collect_list(struct(policy_start, policy_id))), 1, 4)"
    )
    coverage_expr = f"struct(product_id, sum(places) AS places, max(new_since) AS new_since, {earliest_starts} AS starts)"
    daily_coverage = (
        _salted_membership_join(
            visit_days, "day", get_memberships(visits, tables), _covers_day("day")
        )
        .groupBy(*day_key, "product_id", "policy_start")
        .agg(
            *aliased_exprs(
                places="count(*)",
                policy_id="min(policy_id)",
                new_since="max(place.new_since)",
            )
        )
        .groupBy(*day_key, "product_id")
        .agg(*aliased_exprs(cover=coverage_expr))
        .drop("product_id")
    )
    earliest_eligible = """array_min(transform(
        cover.starts, s -> struct(add_months(s.policy_start, coalesce(months, 0)), s.policy_id AS first_policy_id)))"""
    reason = first_match(
        {
            RejectionReason.NO_PRODUCT: "candidates = 0",
            RejectionReason.WAITING_PERIOD: "waiting_until IS NOT NULL",
        },
        RejectionReason.NONE,
    )
    return (
        with_benefits(
            join_summary(
                billed_lines.withColumns(columns(day=BENEFIT_DAY)),
                daily_coverage,
                day_key,
            ),
            tables,
        )
        .withColumns(
            columns(
                cover="IF(array_contains(benefit_products, cover.product_id), cover, NULL)",
                months=product_term("cover.product_id", "waiting"),
            )
        )
        .withColumns(columns(waits_until="add_months(cover.new_since, months)"))
        .groupBy("kind", "line_id")
        .agg(
            *aliased_exprs(
                candidates="CAST(coalesce(sum(cover.places), 0) AS INT)",
                first_policy_id=f"min({earliest_eligible}).first_policy_id",
                waiting_until="max(IF(day < waits_until, waits_until, NULL))",
            )
        )
        .selectExpr(
            "kind",
            "line_id",
            "candidates",
            "first_policy_id",
            f"{reason} AS reason",
            "waiting_until",
        )
    )


def _salted_membership_join(
    df: DataFrame, day: str, memberships: DataFrame, condition: str
) -> DataFrame:
    """Join rows to their insuree's memberships, replicated to each salt bucket in which the insuree has a visit."""
    salt_expr = f"explode(filter(sequence(0, {_N_SALT_BUCKETS - 1}), lane -> bit_get(lanes, lane) = 1)) AS lane"
    return _join_on_insuree(
        df,
        memberships.selectExpr("*", salt_expr),
        f"{_salt_bucket(day)} = lane AND {condition}",
    )


def _join_on_insuree(
    df: DataFrame, memberships: DataFrame, condition: str
) -> DataFrame:
    renamed = memberships.withColumnRenamed("insuree_id", "member_id")
    return df.join(renamed, F.expr(f"insuree_id = member_id AND {condition}"))
