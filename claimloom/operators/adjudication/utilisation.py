"""Utilisation rules that check a line against the insuree's claim history.

Usage is tracked per *subject*: a billable (in units) or a category (in claims). History is aggregated by insuree,
subject and day, and usage in a coverage period is the running total at its end minus the running total before its
start. This avoids a row-level join of history to periods or lines, however many of each an insuree has.
"""

from pyspark.sql import DataFrame

from claimloom.codes import COUNTED_CATEGORIES, RejectionReason, ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import columns, null_as_false, aliased_exprs, switch
from claimloom.functions.terms import IS_ACTIVE, PASSED, QUANTITY
from claimloom.operators.adjudication.context import (
    BILLABLE_KEY,
    billables,
    build_visits,
)
from claimloom.operators.adjudication.coverage import (
    BENEFIT_DAY,
    product_benefit,
    join_candidate_memberships,
    product_term,
)
from claimloom.operators.core.grouping import semi_join, join_summary
from claimloom.sources.scratch import materialize
from claimloom.sources.splitting import ClaimSplitter
from claimloom.sources.tables import Tables

CATEGORY_REASON = switch("category", COUNTED_CATEGORIES)

BILLABLE_SUBJECT = "concat(kind, ':', billable_id)"

_USAGE_KEY = ["insuree_id", *BILLABLE_KEY]
_SUBJECT_KEY = ["insuree_id", "subject"]

_MAX_QTY = product_term("offered_by", "max_qty")
_MAX_COUNT = switch(
    "category",
    {
        name: f"{product_benefit('offered_by')}.max_nos.{name}"
        for name in COUNTED_CATEGORIES
    },
)


def _caps_by_product(cap_expr: str) -> str:
    entries = f"transform(array_distinct(benefit_products), offered_by -> struct(offered_by, {cap_expr}))"
    return f"map_filter(map_from_entries({entries}), (offered_by, cap) -> cap >= 0)"


# Map each product that caps a line to its cap. Requires the line's patient, category and benefit columns.
QUANTITY_CAPS = _caps_by_product(_MAX_QTY)
COUNT_CAPS = f"IF(kind = 'service', {_caps_by_product(_MAX_COUNT)}, NULL)"


class History:
    """Claims past the entered status, and their lines, which count as care already received."""

    def __init__(self, claims: DataFrame, tables: Tables):
        self._claims = claims.where(f"status > {ClaimStatus.ENTERED}")
        self._tables = tables

    def of_insurees(self, visits: DataFrame) -> "History":
        """Filter the history to the insurees in ``visits``, which prunes most rows for a small batch."""
        return History(semi_join(self._claims, visits, "insuree_id"), self._tables)

    def passed_lines(self) -> DataFrame:
        """Return the passed lines of frequency-limited billables, joined to their visits. Includes closed claims."""
        frequency_limited = billables(self._tables.lookup("medical_codes")).where(
            "frequency > 0"
        )
        return self._live_lines(
            materialize(build_visits(self._claims)), frequency_limited
        ).where(PASSED)

    def daily_uses(self) -> DataFrame:
        """Sum ``amount`` on current claims by insuree, ``subject`` and ``day``, and flag whether any line ``passed``."""
        visits = materialize(
            build_visits(
                self._claims,
                f"{IS_CURRENT} AS current",
                "coalesce(category, 'V') AS category",
            )
        )
        lines = self._live_lines(visits, self._ruled_billables()).select(
            "insuree_id",
            *aliased_exprs(
                subject=BILLABLE_SUBJECT,
                day="target_date",
                amount=f"IF(current, {QUANTITY}, 0)",
                passed=PASSED,
            ),
        )
        claims = visits.where("current").selectExpr(
            "insuree_id", "category", "target_date", "1", "false"
        )
        grouped_by_day = lines.union(claims).groupBy(*_SUBJECT_KEY, "day")
        return materialize(
            grouped_by_day.agg(
                *aliased_exprs(amount="sum(amount)", passed="bool_or(passed)")
            )
        )

    def _ruled_billables(self) -> DataFrame:
        """Return billables with a frequency limit, or a quantity limit in any product. Others need no history."""
        quantity_limited = (
            self._tables.lookup("products")
            .selectExpr("inline(benefits)")
            .where("max_qty_adult >= 0 OR max_qty_child >= 0")
            .selectExpr("kind", "code AS billable_code")
        )
        catalogue = billables(self._tables["medical_codes"]).select(
            *BILLABLE_KEY, "billable_code", "frequency"
        )
        return catalogue.where("frequency > 0").unionByName(
            catalogue.join(quantity_limited, quantity_limited.columns, "left_semi")
        )

    def _live_lines(
        self, visits: DataFrame, selected_billables: DataFrame
    ) -> DataFrame:
        lines = ClaimSplitter(visits).pick(self._tables["claim_lines"].where(IS_ACTIVE))
        return lines.join(selected_billables, BILLABLE_KEY, "left_semi").join(
            visits, "claim_id"
        )


def with_utilisation(
    lines: DataFrame, daily_usage: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add utilisation columns from ``daily_usage`` to materialized lines with ``quantity_caps`` and ``count_caps``.

    A line is ``repeated`` if the billable was received on the same day or up to ``frequency`` days earlier.
    ``quantity_limits`` and ``count_limits`` hold the remaining allowance per period for its candidate memberships.
    ``quantity_room`` and ``count_room`` hold the minimum of each, or null if no limit applies.
    """
    lines = lines.withColumns(columns(day=BENEFIT_DAY, billable=BILLABLE_SUBJECT))
    period_usage = materialize(_aggregate_usage_by_day(lines, daily_usage, memberships))
    passed_days = (
        daily_usage.where("passed")
        .groupBy(*_SUBJECT_KEY)
        .agg(*aliased_exprs(days="collect_list(day)"))
    )
    for summary in (
        passed_days.toDF("insuree_id", "billable", "passed_days"),
        period_usage.toDF("insuree_id", "billable", "day", "quantities"),
        period_usage.toDF("insuree_id", "category", "day", "counts"),
    ):
        lines = join_summary(lines, summary, summary.columns[:-1])

    def build_limits_expr(usage_col: str, caps_col: str, min_cap: int) -> str:
        remaining = f"greatest({caps_col}[u.product_id], {min_cap}) - u.used"
        capped_usage = (
            f"filter({usage_col}, u -> map_contains_key({caps_col}, u.product_id))"
        )
        return f"transform({capped_usage}, u -> struct(u.period, {remaining} AS room))"

    is_repeated = "exists(passed_days, passed -> passed <= target_date AND datediff(target_date, passed) <= frequency)"
    # A count cap of 0 is treated as 1, so the first claim is still allowed.
    return lines.selectExpr(
        "* EXCEPT (day, passed_days, quantities, counts, quantity_caps, count_caps)",
        f"{null_as_false(f'frequency > 0 AND {is_repeated}')} AS repeated",
        f"{build_limits_expr('quantities', 'quantity_caps', 0)} AS quantity_limits",
        f"{build_limits_expr('counts', 'count_caps', 1)} AS count_limits",
    ).selectExpr(
        "*",
        "array_min(quantity_limits.room) AS quantity_room",
        "array_min(count_limits.room) AS count_room",
    )


def cap_quantities(
    lines: DataFrame, history: History, memberships: DataFrame, tables: Tables
) -> DataFrame:
    """Return prior usage and the allowed quantity for each line and candidate membership with a quantity limit."""
    candidates = join_candidate_memberships(lines, memberships, tables, _MAX_QTY)
    select_exprs = (
        "kind",
        "line_id",
        "membership_id",
        "limit AS max_qty",
        f"{QUANTITY} AS quantity",
    )
    return _with_candidate_usage(
        candidates, BILLABLE_SUBJECT, history, *select_exprs
    ).selectExpr(
        "* EXCEPT (quantity)",
        f"{round_to_cents('IF(used + quantity <= max_qty, quantity, greatest(max_qty - used, 0))')} AS allowed",
        f"IF(used + quantity <= max_qty OR used < max_qty, {RejectionReason.NONE}, {RejectionReason.QUANTITY}) AS reason",
    )


def cap_category_counts(
    lines: DataFrame, history: History, memberships: DataFrame, tables: Tables
) -> DataFrame:
    """Return the prior claim count and the verdict for each claim and candidate membership that caps its category."""
    candidates = join_candidate_memberships(
        lines.where("kind = 'service'"), memberships, tables, _MAX_COUNT
    )
    claim_counts = _with_candidate_usage(
        candidates,
        "category",
        history,
        "claim_id",
        "membership_id",
        "category",
        "limit AS max_no",
    )
    reason = (
        f"IF(used < greatest(max_no, 1), {RejectionReason.NONE}, {CATEGORY_REASON})"
    )
    return claim_counts.withColumns(
        columns(used="BIGINT(used)", reason=reason)
    ).distinct()


def check_frequency_in_order(lines: DataFrame, history: History) -> DataFrame:
    """Apply only the frequency rule to a batch, with accepted lines blocking later ones.

    Only the new claim with the lowest ID can be accepted on a given day, so rows are aggregated to one entry
    per day for each insuree and billable, and the resulting short array is folded in date order.
    """
    lines = lines.where("frequency > 0")
    day_key = [*_USAGE_KEY, "target_date"]
    usage_days = (
        lines.selectExpr(*day_key, "frequency", "claim_id AS new_id")
        .unionByName(
            history.passed_lines().selectExpr(*day_key, "claim_id AS stored_id"),
            allowMissingColumns=True,
        )
        .groupBy(*day_key)
        .agg(
            *aliased_exprs(
                frequency="max(frequency)",
                new_id="min(new_id)",
                stored_id="max(stored_id)",
            )
        )
        .groupBy(*_USAGE_KEY)
        .agg(
            *aliased_exprs(
                frequency="max(frequency)",
                days="sort_array(collect_list(struct(target_date, new_id, stored_id)))",
            )
        )
        .where("frequency IS NOT NULL")
    )
    latest_usage = """aggregate(days, CAST(array() AS ARRAY<STRUCT<day: DATE, claim_id: BIGINT>>),
        (uses, d) -> array_append(uses, IF(
            d.stored_id IS NULL AND datediff(d.target_date, try_element_at(uses, -1).day) <= frequency,
            try_element_at(uses, -1),
            struct(d.target_date AS day, coalesce(d.stored_id, d.new_id) AS claim_id))))"""
    latest_accepted_claims = usage_days.selectExpr(
        *_USAGE_KEY,
        f"inline(arrays_zip(days.target_date, {latest_usage}.claim_id)) AS (target_date, holder_id)",
    )
    return join_summary(lines, latest_accepted_claims, day_key).selectExpr(
        "kind",
        "line_id",
        f"IF(holder_id = claim_id, {RejectionReason.NONE}, {RejectionReason.FREQUENCY}) AS reason",
        "nullif(holder_id, claim_id) AS blocked_by",
    )


def _aggregate_usage_by_day(
    lines: DataFrame, daily_usage: DataFrame, memberships: DataFrame
) -> DataFrame:
    """For each insuree, capped subject and line day, collect the amount ``used`` per product period covering that day.

    If a product's highest period usage exceeds every cap, only that period is returned, since the line is rejected
    regardless of what the batch adds. This pruning is skipped if the batch bills a negative quantity, reducing usage.
    """
    max_cap_expr = "array_max(map_values({}))".format
    unpivot_expr = f"stack(2, billable, {max_cap_expr('quantity_caps')}, {QUANTITY} < 0, category, {max_cap_expr('count_caps')}, false)"
    capped_subjects = (
        lines.selectExpr(
            "insuree_id", "day", f"{unpivot_expr} AS (subject, cap, gives_back)"
        )
        .groupBy(*_SUBJECT_KEY)
        .agg(
            *aliased_exprs(
                days="collect_set(IF(cap IS NULL, NULL, day))",
                cap="IF(any(gives_back), NULL, greatest(max(cap), 1))",
            )
        )
        .where("size(days) > 0")
    )
    coverage_periods = memberships.selectExpr(
        "insuree_id", "place.* EXCEPT (new_since)"
    ).where("period IS NOT NULL")
    period_usage = _with_period_usage(
        capped_subjects.select(*_SUBJECT_KEY).join(
            coverage_periods.distinct(), "insuree_id"
        ),
        daily_usage,
    )
    usage_struct = "struct(used, product_id, period)"
    return (
        capped_subjects.selectExpr(*_SUBJECT_KEY, "cap", "explode(days) AS day")
        .join(period_usage, _SUBJECT_KEY)
        .where("day BETWEEN first_day AND cover_end")
        .groupBy(*_SUBJECT_KEY, "cap", "day", "product_id", "period")
        .agg(*aliased_exprs(used="max(used)"))
        .groupBy(*_SUBJECT_KEY, "cap", "day", "product_id")
        .agg(
            *aliased_exprs(
                used=f"IF(max(used) > cap, array(max({usage_struct})), collect_list({usage_struct}))"
            )
        )
        .groupBy(*_SUBJECT_KEY, "day")
        .agg(*aliased_exprs(used="flatten(collect_list(used))"))
    )


def _with_candidate_usage(
    candidates: DataFrame, subject: str, history: History, *select_exprs: str
) -> DataFrame:
    """Select ``select_exprs`` from each candidate and add the amount of the subject ``used`` in its coverage period."""
    join_keys = [*_SUBJECT_KEY, "cover_start", "cover_end"]
    keyed_candidates = materialize(
        candidates.selectExpr(
            *select_exprs,
            "insuree_id",
            f"{subject} AS subject",
            "place.cover_start",
            "place.cover_end",
        )
    )
    return join_summary(
        keyed_candidates,
        _with_period_usage(
            keyed_candidates.select(*join_keys).distinct(), history.daily_uses()
        ),
        join_keys,
    ).drop(*join_keys)


def _with_period_usage(periods: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Add ``used``, the subject's usage from ``cover_start`` to ``cover_end``. Rows in ``periods`` must be distinct."""
    boundaries = periods.selectExpr(
        "*", "stack(2, cover_start - 1, -1, cover_end, 1) AS (day, sign)"
    )
    return (
        boundaries.unionByName(daily_usage.drop("passed"), allowMissingColumns=True)
        .withColumns(
            columns(
                so_far="sum(amount) OVER (PARTITION BY insuree_id, subject ORDER BY day)"
            )
        )
        .where("sign IS NOT NULL")
        .groupBy(*periods.columns)
        .agg(*aliased_exprs(used=total("IF(sign > 0, so_far, -so_far)")))
    )
