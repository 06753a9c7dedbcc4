"""End-to-end batch adjudication: validation, product assignment, pricing, valuation and claim decisions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.codes import LineStatus, RejectionReason, ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import columns, first_match, aliased_exprs
from claimloom.functions.terms import (
    APPROVED_VALUE,
    NO_REJECTION_REASON,
    PASSED,
    TARGET_DATE,
)
from claimloom.operators.adjudication.context import (
    get_billed_lines,
    build_visits,
    with_category,
    with_facility,
    with_patient,
)
from claimloom.operators.adjudication.coverage import (
    get_memberships,
    with_benefits,
    with_claim_errors,
    with_coverage,
)
from claimloom.operators.adjudication.drawdown import compute_running_balances
from claimloom.operators.adjudication.ledger import aggregate_postings
from claimloom.operators.adjudication.limits import GROUP_ATTRIBUTES, PAYABLE
from claimloom.operators.adjudication.pricing import (
    ASSIGNMENT_COLUMNS,
    UNIT_PRICE,
    PricingBasis,
    assign_products_per_basis,
    assign_products,
    verified_price,
    with_list_price,
)
from claimloom.operators.adjudication.repeats import get_line_states_per_step
from claimloom.operators.adjudication.utilisation import History, with_utilisation
from claimloom.operators.adjudication.validation import (
    RULE_INPUTS,
    VERDICT_COLUMNS,
    validate_lines,
    with_rule_inputs,
    with_verdicts,
)
from claimloom.operators.adjudication.valuation import (
    CHARGE_COLUMNS,
    MAGNITUDE,
    MAX_MAGNITUDE,
    value_lines,
    with_charges,
    with_product_terms,
)
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.reporting.search import ClaimFilter, filter_claims
from claimloom.rules import Rules
from claimloom.sources.scratch import run_concurrently, materialize
from claimloom.sources.tables import Tables

# A predicate on the claims table, a search filter, or a DataFrame of ``claim_id`` values.
Selection = str | Column | ClaimFilter | DataFrame

BY_TARGET_DATE = f"struct({TARGET_DATE} AS day, claim_id)"

_IS_PASSING = f"({PASSED} AND {NO_REJECTION_REASON})"
_STORED_STATUSES = "struct(status, review_status, feedback_status) AS stored"
_NO_ERRORS = "CAST(array() AS ARRAY<INT>)"

# Line columns retained through validation, and the additional columns required for valuation.
_LINE_COLUMNS = ("claim_id", "kind", "line_id", *VERDICT_COLUMNS, "turn", "category")
_RULE_COLUMNS = ("date_from", *RULE_INPUTS)
_PRICED_LINE_COLUMNS = (
    *_LINE_COLUMNS,
    *GROUP_ATTRIBUTES,
    *ASSIGNMENT_COLUMNS,
    "price_asked",
    "price_adjusted",
    "price_approved",
    "unit_price",
    "magnitude",
    "category_cap",
    "exempt",
)


@dataclass(frozen=True)
class Batch:
    """A set of claims to adjudicate together.

    Attributes:
        claims: The claims, each with a ``turn`` sort key that defines the processing order.
        lines: A line table containing the lines of these claims.
        stored: All stored claims, with ``in_batch`` true for those in ``claims``.
        keeps_category: The SQL condition under which an accepted claim keeps its stored category.
        steps: Set if claims may be processed more than once. One row per ``turn``, with ``claim_id``, ``insuree_id``,
            a unique ``step_id`` (the claim ID for a claim's first step), the ``previous_step`` ID, and ``finishes``:
            whether the step finalises an accepted claim, keeping its category, or leaves it checked and classified.
            When set, decisions use ``step_id`` as their ``claim_id``, and ``stored`` may omit the batch's claims.
    """

    claims: DataFrame
    lines: DataFrame
    stored: DataFrame
    keeps_category: str = "false"
    steps: DataFrame | None = None

    def history(self, tables: Tables, claim_predicate: str = "true") -> History:
        """Return the claim history to validate against, excluding batch claims that match ``claim_predicate``."""
        return History(
            self.stored.where(f"(in_batch AND {claim_predicate}) IS NOT TRUE"), tables
        )


@dataclass(frozen=True)
class Decisions:
    """Adjudication results for a batch.

    Attributes:
        claims: One row per claim, with its ``stored`` statuses, ``claim_errors``, totals and ``rejection_reason``
            (null if the claim is accepted).
        lines: One row per current line, with its result columns.
        postings: Ledger postings for accepted claims; None if the batch was only validated.
    """

    claims: DataFrame
    lines: DataFrame
    postings: DataFrame | None = None

    def errors(self) -> DataFrame:
        """Return all errors and rejection reasons. ``kind`` and ``line_id`` are null for claim-level errors."""
        reasons_expr = "explode(array_compact(array_append(claim_errors, rejection_reason))) AS reason"
        return (
            self.lines.where(f"NOT {NO_REJECTION_REASON}")
            .selectExpr("claim_id", "kind", "line_id", "rejection_reason AS reason")
            .unionByName(
                self.claims.selectExpr("claim_id", reasons_expr),
                allowMissingColumns=True,
            )
        )


def select_batch(tables: Tables, selection: Selection) -> Batch:
    """Build a batch of the current claims matching ``selection``, to be processed by target date and then ID."""
    stored_claims = tables["claims"]
    if isinstance(selection, ClaimFilter):
        selection = filter_claims(stored_claims, selection, tables)
    if isinstance(selection, DataFrame):
        selected_ids = materialize(
            selection.selectExpr("claim_id", "true AS listed").distinct()
        )
        stored_claims = stored_claims.join(selected_ids, "claim_id", "left")
        selection = "listed"
    is_selected = F.expr(IS_CURRENT) & (
        F.expr(selection) if isinstance(selection, str) else selection
    )
    return Batch(
        claims=stored_claims.where(is_selected).selectExpr(
            "*", f"{BY_TARGET_DATE} AS turn"
        ),
        lines=tables["claim_lines"],
        stored=stored_claims.withColumn("in_batch", is_selected),
    )


def validate_batch(
    batch: Batch, tables: Tables, rules: Rules, in_order: bool
) -> Decisions:
    """Run only the validation rules. Claims with no passing lines are rejected."""
    input_cols = (*_LINE_COLUMNS, "insuree_id", "target_date", *_RULE_COLUMNS)
    visits, *inputs = _stage_validation_inputs(
        batch, "true", tables, rules, in_order, lambda df: df.select(*input_cols)
    )
    validated = validate_lines(*inputs, rules, in_order)
    lines = materialize(
        validated.selectExpr("claim_id", "kind", "line_id", *VERDICT_COLUMNS)
    )
    passed_counts = (
        lines.where(_IS_PASSING)
        .groupBy("claim_id")
        .agg(*aliased_exprs(lines_passed="count(*)"))
    )
    rejection_reason = first_match(
        {RejectionReason.INVALID_BILLABLE: f"{rules.validate} AND lines_passed IS NULL"}
    )
    claims = visits.join(passed_counts, "claim_id", "left").selectExpr(
        "claim_id", "claim_errors", f"{rejection_reason} AS rejection_reason"
    )
    return Decisions(claims, lines)


def adjudicate(batch: Batch, tables: Tables, rules: Rules) -> Decisions:
    """Adjudicate claims in processing order, accounting for the benefits granted to earlier claims.

    Claims that are already checked keep their verdicts and products and are only priced and valued. A claim
    whose amounts would overflow the table columns is rejected, and the others are adjudicated as usual.
    """
    if batch.steps is None:
        visits, assigned_lines = _screen_batch(batch, tables, rules)
        reversals = None
    else:
        visits, assigned_lines = _screen_steps(batch, tables, rules)
        reversals = batch.steps.selectExpr("previous_step AS claim_id", "turn")
    adjusted_price = (
        "IF(payable AND price_approved IS NULL, unit_price, price_adjusted)"
    )
    decision_cols = [
        "claim_id",
        "kind",
        "line_id",
        *VERDICT_COLUMNS,
        *ASSIGNMENT_COLUMNS,
        "price_adjusted",
    ]
    flag_cols = ["payable", "unassigned", "too_large"]
    is_too_large = f"sum(IF({_IS_PASSING}, magnitude, 0)) OVER (PARTITION BY claim_id) > {MAX_MAGNITUDE}"
    approved_value = f"IF(too_large, NULL, {APPROVED_VALUE}) AS approved_value"
    charges = materialize(
        with_charges(assigned_lines.withColumns(columns(too_large=is_too_large)))
        .withColumns(columns(payable="payable AND NOT too_large"))
        .withColumns(
            columns(price_adjusted=adjusted_price, charged="IF(payable, charged, 0)")
        )
        .selectExpr(
            *dict.fromkeys([*decision_cols, *flag_cols, *CHARGE_COLUMNS]),
            approved_value,
        )
    )
    claim_order = batch.claims.select("claim_id", "turn")
    balances = compute_running_balances(
        charges.where("payable"),
        tables.current("claim_ledger"),
        claim_order,
        tables,
        reversals,
    )
    posting_cols = [
        "insuree_id",
        "hospital_visit",
        "category",
        "category_cap",
        "exempt",
        "within_category",
    ]
    amount_cols = ["deducted", "over_ceiling", "paid"]
    valued = materialize(
        value_lines(charges, balances).selectExpr(
            *decision_cols, *flag_cols, "approved_value", *posting_cols, *amount_cols
        )
    )
    postings = aggregate_postings(valued.where("payable"))
    return Decisions(
        _decide_claims(visits, valued, postings),
        valued.selectExpr(
            *decision_cols,
            *(
                f"IF(payable, {round_to_cents(name)}, NULL) AS {name}"
                for name in amount_cols
            ),
        ),
        postings,
    )


def payable_charges(batch: Batch, tables: Tables, rules: Rules) -> DataFrame:
    """Return the ``CHARGE_COLUMNS`` and ``gross`` value of lines that are payable in their stored state."""
    return with_charges(
        _price_stored_lines(batch.claims, batch.lines, tables, rules).where("payable")
    ).selectExpr(*CHARGE_COLUMNS, "gross")


def _screen_batch(
    batch: Batch, tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's claims with their errors, and its lines with their verdicts, products and prices."""
    is_checked = f"status = {ClaimStatus.CHECKED}"
    any_checked, any_unchecked = batch.claims.selectExpr(
        f"any({is_checked})", f"any(NOT {is_checked})"
    ).first()
    claim_dfs, line_dfs = [], []
    if any_unchecked:
        visits, validated = _validate_and_assign(
            batch, f"NOT {is_checked}", tables, rules
        )
        claim_dfs.append(visits.select("claim_id", "stored", "claim_errors"))
        line_dfs.append(validated)
    if any_checked or not any_unchecked:
        checked_claims = batch.claims.where(is_checked)
        claim_dfs.append(
            checked_claims.selectExpr(
                "claim_id", _STORED_STATUSES, f"{_NO_ERRORS} AS claim_errors"
            )
        )
        line_dfs.append(_price_stored_lines(checked_claims, batch.lines, tables, rules))
    return reduce(DataFrame.unionByName, claim_dfs), reduce(
        DataFrame.unionByName, line_dfs
    )


def _screen_steps(
    batch: Batch, tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Like ``_screen_batch``, but per step. Lines are joined to the other tables once, regardless of step count."""

    def assign_and_price(lines: DataFrame) -> DataFrame:
        # A line keeps its stored product only when it is not validated, so it needs no quantity or count caps.
        caps = {
            name: f"IF(basis = {PricingBasis.AS_STORED}, NULL, {name})"
            for name in ("quantity_caps", "count_caps")
        }
        priced = _price_lines(
            assign_products_per_basis(lines, _unit_price(rules)), tables, rules
        )
        return priced.withColumns(columns(**caps)).select(
            *_PRICED_LINE_COLUMNS, *_RULE_COLUMNS, "basis", "stored"
        )

    multi_step_claims = batch.steps.where("previous_step = claim_id").selectExpr(
        "claim_id", "true AS returns"
    )
    single_step_basis = f"IF(status = {ClaimStatus.CHECKED}, {PricingBasis.AS_STORED}, {PricingBasis.STORED_PRICE})"
    bases = f"IF(returns, sequence({min(PricingBasis)}, {max(PricingBasis)}), array({single_step_basis})) AS bases"
    flagged_batch = replace(
        batch,
        claims=batch.claims.join(multi_step_claims, "claim_id", "left"),
        keeps_category="true",
    )
    visits, *inputs = _stage_validation_inputs(
        flagged_batch,
        "true",
        tables,
        rules,
        in_order=True,
        finish=assign_and_price,
        carried=[bases],
    )
    line_states = get_line_states_per_step(
        materialize(with_utilisation(*inputs)), batch.steps, rules
    )
    step_order = batch.steps.selectExpr("step_id AS claim_id", "turn")
    line_states = materialize(
        line_states.drop("turn")
        .join(step_order, "claim_id")
        .withColumns(columns(magnitude=MAGNITUDE))
    )

    validated = (
        with_verdicts(line_states.where("NOT checked"), rules)
        if rules.validate
        else line_states.where("NOT checked")
    )
    lines = _block_unassigned_claims(
        validated.select(*_PRICED_LINE_COLUMNS)
    ).unionByName(_keep_verdicts(line_states.where("checked")))
    claims = join_summary(
        batch.steps.select("claim_id", "step_id"), visits, ["claim_id"]
    )
    return claims.selectExpr("step_id AS claim_id", "stored", "claim_errors"), lines


def _price_stored_lines(
    claims: DataFrame, lines: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    billed_lines = _enrich_billed_lines(
        with_patient(build_visits(claims, "turn"), tables["insurees"]), lines, tables
    )
    return _keep_verdicts(_price_lines(billed_lines, tables, rules))


def _keep_verdicts(priced: DataFrame) -> DataFrame:
    return priced.selectExpr(
        *_PRICED_LINE_COLUMNS, "false AS unassigned", f"{PAYABLE} AS payable"
    )


def _validate_and_assign(
    batch: Batch, claim_predicate: str, tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the visits of claims matching ``claim_predicate``, and their lines with verdicts and products.

    A passing line with no matching product makes its entire claim unpayable.
    """

    def assign_and_price(lines: DataFrame) -> DataFrame:
        return _price_lines(assign_products(lines), tables, rules).select(
            *_PRICED_LINE_COLUMNS, *_RULE_COLUMNS
        )

    visits, *inputs = _stage_validation_inputs(
        batch, claim_predicate, tables, rules, in_order=True, finish=assign_and_price
    )
    is_assignable = f"policy_id IS NOT NULL AND magnitude <= {MAX_MAGNITUDE}"
    validated = validate_lines(
        *inputs,
        rules,
        in_order=True,
        assignable=is_assignable,
        payable="version_id IS NOT NULL",
    )
    return visits, _block_unassigned_claims(validated.drop("date_from"))


def _block_unassigned_claims(validated: DataFrame) -> DataFrame:
    is_unassigned = f"({_IS_PASSING} AND policy_id IS NULL)"
    return validated.withColumns(
        columns(
            unassigned=is_unassigned,
            payable=f"{PAYABLE} AND NOT bool_or({is_unassigned}) OVER (PARTITION BY claim_id)",
            status=f"IF({is_unassigned}, {LineStatus.REJECTED}, status)",
            rejection_reason=f"IF({is_unassigned}, {RejectionReason.NO_PRODUCT}, rejection_reason)",
        )
    )


def _decide_claims(
    claims: DataFrame, lines: DataFrame, postings: DataFrame
) -> DataFrame:
    line_summary = lines.groupBy("claim_id", "category").agg(
        *aliased_exprs(
            lines_passed=f"count_if({_IS_PASSING})",
            lines_rejected=f"count_if(NOT {_IS_PASSING})",
            unassigned="count_if(unassigned)",
            too_large="bool_or(too_large)",
            approved_value=total("approved_value", where=_IS_PASSING),
            relative="bool_or(payable AND price_origin <=> 'relative')",
        )
    )
    posting_totals = postings.groupBy("claim_id").agg(
        *aliased_exprs(deducted=total("deducted"), paid=total("paid"))
    )
    rejection_reason = first_match(
        {
            RejectionReason.INVALID_BILLABLE: "lines_passed + unassigned = 0",
            RejectionReason.AMOUNT_TOO_LARGE: "too_large",
            RejectionReason.NO_PRODUCT: "paid IS NULL",
        }
    )
    return (
        claims.join(line_summary, "claim_id", "left")
        .join(posting_totals, "claim_id", "left")
        .fillna(0, ["lines_passed", "lines_rejected", "unassigned"])
        .withColumns(columns(rejection_reason=rejection_reason))
        .drop("unassigned", "too_large")
    )


def _stage_validation_inputs(
    batch: Batch,
    claim_predicate: str,
    tables: Tables,
    rules: Rules,
    in_order: bool,
    finish: Callable[[DataFrame], DataFrame],
    carried: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Stage the visits, lines, historical usage and memberships for the claims matching ``claim_predicate``.

    Each is first filtered to the batch's claims or insurees, and computed once. ``finish`` is the final
    transformation applied to the lines; ``carried`` lists extra claim-level SQL expressions passed through to it.
    """
    kept_category = (
        f"IF({batch.keeps_category}, coalesce(category, 'V'), NULL) AS kept_category"
    )
    base_visits = build_visits(
        batch.claims.where(claim_predicate),
        "turn",
        _STORED_STATUSES,
        kept_category,
        *carried,
    )

    def stage_lines() -> tuple[DataFrame, DataFrame, DataFrame]:
        memberships = materialize(get_memberships(base_visits, tables, in_order))
        visits = with_claim_errors(
            with_patient(with_coverage(base_visits, memberships), tables["insurees"])
        )
        if not rules.validate:
            visits = visits.withColumns(
                columns(claim_errors=_NO_ERRORS, line_reason="INT(NULL)")
            )
        visits = materialize(visits)
        return (
            memberships,
            visits,
            materialize(
                finish(
                    with_rule_inputs(_enrich_billed_lines(visits, batch.lines, tables))
                )
            ),
        )

    history = batch.history(tables, claim_predicate).of_insurees(base_visits)
    (memberships, visits, lines), daily_usage = run_concurrently(
        tables.spark, stage_lines, history.daily_uses
    )
    return visits, lines, daily_usage, memberships


def _enrich_billed_lines(
    visits: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    billed_lines = with_facility(
        with_category(get_billed_lines(visits, lines.where(IS_CURRENT), tables)), tables
    )
    return with_benefits(with_list_price(billed_lines, tables), tables)


def _unit_price(rules: Rules) -> str:
    # Compare the asked price, since the adjusted price is already capped when a submitted claim is processed.
    return verified_price("price_asked") if rules.verify_packages else UNIT_PRICE


def _price_lines(assigned_lines: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    priced = assigned_lines.withColumns(
        columns(unit_price=_unit_price(rules))
    ).withColumns(columns(magnitude=MAGNITUDE))
    return with_product_terms(priced, tables)
