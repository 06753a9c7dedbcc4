"""Sequential reference adjudicator in plain Python: each claim's result is stored before the next is evaluated."""

from calendar import monthrange
from collections import defaultdict
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import Rows

_COUNT_LIMIT_REJECTION_CODES = {"H": 11, "V": 12, "C": 13, "S": 14, "D": 15, "A": 19}


def target_date(claim: dict) -> date:
    return claim["date_to"] or claim["date_from"]


def sort_by_target_date(claims: Rows) -> Rows:
    return sorted(claims, key=lambda claim: (target_date(claim), claim["claim_id"]))


def is_current(row: dict | None) -> bool:
    return row is not None and row["validity_to"] is None


def _is_active_line(line: dict) -> bool:
    return is_current(line) and not line["rejection_reason"]


def _is_valid_on(row: dict, day: date) -> bool:
    return _within(
        datetime.combine(day, time.min),
        row["validity_from"],
        row["validity_to"] or datetime.max,
    )


def _within(value, low, high) -> bool:
    return low is not None and high is not None and low <= value <= high


def _is_covered_on(member: dict, day: date) -> bool:
    in_policy_period = _within(day, member["policy_start"], member["policy_expiry"])
    return (
        member["policy_status"] in (2, 8)
        and in_policy_period
        and _is_member(member, day)
    )


def _is_member(member: dict, day: date) -> bool:
    return _within(day, member["member_start"], member["member_expiry"])


def _add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def _effective_quantity(line: dict) -> Decimal:
    return _coalesce(line["qty_approved"], line["qty_provided"])


def _coalesce(*values):
    return next((value for value in values if value is not None), None)


def _round_to_cents(amount: Decimal | int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _group_by(rows: Rows, key: str) -> dict[int, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


class ReferenceAdjudicator:
    """Adjudicates claims one at a time, mutating the rows of the given tables in place."""

    def __init__(self, tables: dict[str, Rows], strict_counts: bool = False):
        self.strict_counts = strict_counts
        self.claims = _group_by(tables["claims"], "insuree_id")
        self.lines = _group_by(
            list(filter(is_current, tables["claim_lines"])), "claim_id"
        )
        self.ledger = list(filter(is_current, tables["claim_ledger"]))
        self.memberships = _group_by(tables["policy_members"], "insuree_id")
        self.members = _group_by(
            list(filter(is_current, tables["policy_members"])), "policy_id"
        )
        self.insurees = {row["insuree_id"]: row for row in tables["insurees"]}
        self.facilities = {row["facility_id"]: row for row in tables["facilities"]}
        self.billables = {
            (row["kind"], row["code_id"]): row for row in tables["medical_codes"]
        }
        self.products = {row["product_id"]: row for row in tables["products"]}
        self.benefits = {
            (product["product_id"], benefit["kind"], benefit["code"]): benefit
            for product in tables["products"]
            for benefit in reversed(product["benefits"] or [])
            if is_current(benefit) and benefit["code"]
        }

    def validate(self, claim: dict) -> bool:
        """Set each line's status and rejection reason, and return True if any line passes."""
        lines = self.lines[claim["claim_id"]]
        line_results = [self._verdict(claim, line) for line in lines]
        count_limit_reason = max(
            (
                reason
                for reason, _ in line_results
                if reason in _COUNT_LIMIT_REJECTION_CODES.values()
            ),
            default=0,
        )
        for line, (reason, remaining_qty) in zip(lines, line_results):
            reason = (
                count_limit_reason
                if self.strict_counts and count_limit_reason
                else reason
            )
            line.update(rejection_reason=reason, status=2 if reason else 1)
            if reason and self.strict_counts:
                line["qty_approved"] = 0
            if (
                not reason
                and remaining_qty is not None
                and _effective_quantity(line) > remaining_qty
            ):
                line[
                    "qty_provided" if line["qty_approved"] is None else "qty_approved"
                ] = remaining_qty
        return any(line["status"] == 1 for line in lines)

    def accept(self, claim: dict) -> None:
        claim.update(status=4, category=self._category(claim))

    def submit(self, claim: dict) -> dict:
        """Adjudicate one claim and return whether it was accepted and the amounts posted to the ledger."""
        is_valid = claim["status"] == 4 or (
            self.validate(claim) and self._assign(claim)
        )
        self.ledger = [
            row for row in self.ledger if row["claim_id"] != claim["claim_id"]
        ]
        groups = defaultdict(list)
        for line in self.lines[claim["claim_id"]] if is_valid else []:
            if (
                line["status"] == 1
                and _is_active_line(line)
                and line["policy_id"] is not None
                and self._version(claim, line)
            ):
                groups[line["policy_id"], line["product_id"]].append(line)
        postings = [self._value(claim, lines) for lines in groups.values()]
        self.ledger += postings
        if postings and claim["status"] != 4:
            self.accept(claim)
        return {
            "claim_id": claim["claim_id"],
            "accepted": bool(postings),
            "relative": any(
                line["price_origin"] == "relative"
                for lines in groups.values()
                for line in lines
            ),
            "deducted": sum(row["ded_g"] for row in postings) if postings else None,
            "paid": sum(row["rem_g"] for row in postings) if postings else None,
        }

    def _billable(self, line: dict) -> dict:
        return self.billables.get((line["kind"], line["billable_id"]), {})

    def _benefit(self, product_id: int, line: dict) -> dict | None:
        return self.benefits.get(
            (product_id, line["kind"], self._billable(line).get("code"))
        )

    def _age(self, claim: dict, day: date) -> str:
        birth_date = self.insurees.get(claim["insuree_id"], {}).get("dob")
        return (
            "adult"
            if birth_date is None or _add_months(birth_date, 18 * 12) <= day
            else "child"
        )

    def _category(self, claim: dict) -> str:
        services = [
            self._billable(line)
            for line in self.lines[claim["claim_id"]]
            if line["kind"] == "service"
        ]
        categories = {
            service["category"] for service in services if is_current(service or None)
        }
        categories |= {"V", "H" if target_date(claim) != claim["date_from"] else "V"}
        return next(category for category in "SDAHCOV" if category in categories)

    def _list_entries(self, claim: dict, line: dict) -> Rows:
        facility = self.facilities.get(claim["facility_id"], {})
        name = facility.get(f"{line['kind']}_pricelist")
        name = (
            _coalesce(name, facility.get("service_pricelist"))
            if line["kind"] == "lab"
            else name
        )
        entries = [
            e
            for e in self._billable(line).get("prices") or []
            if e and name and e["pricelist"] == name
        ]
        return sorted(
            (
                e
                for e in entries
                if not e["list_closed"] and _is_valid_on(e, target_date(claim))
            ),
            key=is_current,
        )

    def _claim_reason(self, claim: dict) -> int:
        day = target_date(claim)
        insuree = self.insurees.get(claim["insuree_id"])
        is_insured = any(
            (_is_valid_on(m, day) and _is_covered_on(m, day))
            or (
                is_current(m)
                and (m["member_start"] or date.max) <= claim["date_from"]
                and (m["member_expiry"] or date.min) >= day
            )
            for m in self.memberships[claim["insuree_id"]]
        )
        if claim["date_claimed"] < claim["date_from"]:
            return 9
        return 7 if not is_insured or (insuree and not is_current(insuree)) else 0

    def _verdict(self, claim: dict, line: dict) -> tuple[int, Decimal | None]:
        if reason := self._claim_reason(claim) or line["rejection_reason"]:
            return reason, None
        day = target_date(claim)
        billable = self._billable(line)
        history = [
            other
            for other in self.claims[claim["insuree_id"]]
            if other["status"] > 2 and other is not claim
        ]
        prior_usage = [
            (other, other_line)
            for other in history
            for other_line in self.lines[other["claim_id"]]
            if other_line["billable_id"] == line["billable_id"]
            and other_line["kind"] == line["kind"]
            and _is_active_line(other_line)
        ]
        care_type = self.facilities.get(claim["facility_id"], {}).get("care_type")
        sex = self.insurees.get(claim["insuree_id"], {}).get("sex")
        patient_bits = {"M": 1, "F": 2}.get(sex, 0) | {"adult": 4, "child": 8}[
            self._age(claim, day)
        ]
        frequency = billable.get("frequency")
        mask = billable.get("patient_mask")
        gap_days = [
            (day - target_date(other)).days
            for other, other_line in prior_usage
            if other_line["status"] == 1
        ]
        violations = {
            1: billable.get("validity_to") is not None,
            2: not self._list_entries(claim, line),
            10: {care_type, billable.get("care_type")} == {"I", "O"}
            or (care_type == "O" and day != claim["date_from"]),
            4: mask and mask & patient_bits != patient_bits,
            5: frequency and any(0 <= gap <= frequency for gap in gap_days),
        }
        for reason in (
            (1, 2, 10, 5, 4) if line["kind"] == "service" else (1, 2, 10, 4, 5)
        ):
            if violations[reason]:
                return reason, None
        return self._benefit_verdict(claim, line, history, prior_usage)

    def _benefit_verdict(
        self, claim: dict, line: dict, history: Rows, prior_usage: list
    ) -> tuple[int, Decimal | None]:
        day = claim["date_from"] if line["kind"] == "item" else target_date(claim)
        insuree = self.insurees.get(claim["insuree_id"])
        age_group = self._age(claim, day)
        category = self._category(claim)
        family_id = insuree["family_id"] if is_current(insuree) else None
        candidates = [
            (m, benefit)
            for m in self.memberships[claim["insuree_id"]]
            if family_id is not None
            and m["family_id"] == family_id
            and is_current(m)
            and _is_covered_on(m, day)
            if (benefit := self._benefit(m["product_id"], line))
        ]
        reasons, remaining_quantities = set(), []
        for member, benefit in candidates:
            start, end = member["member_start"], min(
                member["member_expiry"], member["policy_expiry"]
            )
            period_claims = {
                c["claim_id"]: c
                for c in history
                if is_current(c) and start <= target_date(c) <= end
            }
            newly_covered = (
                member["policy_stage"] == "N" or start > member["policy_start"]
            )
            if newly_covered and day < _add_months(
                start, benefit[f"waiting_{age_group}"] or 0
            ):
                reasons.add(17)
            if (max_qty := _coalesce(benefit[f"max_qty_{age_group}"], -1)) >= 0:
                remaining_quantities.append(
                    max_qty
                    - sum(
                        _effective_quantity(other_line)
                        for other, other_line in prior_usage
                        if other["claim_id"] in period_claims
                    )
                )
            max_count = _coalesce(
                self.products[member["product_id"]].get(f"max_no_{category.lower()}"),
                -1,
            )
            category_count = sum(
                (other["category"] or "V") == category
                for other in period_claims.values()
            )
            if (
                line["kind"] == "service"
                and 0 <= max_count <= category_count
                and category_count
            ):
                reasons.add(_COUNT_LIMIT_REJECTION_CODES[category])
        if any(
            remaining <= 0 and _effective_quantity(line) > remaining
            for remaining in remaining_quantities
        ):
            reasons.add(16)
        ranked_reasons = [
            reason
            for reason in (*_COUNT_LIMIT_REJECTION_CODES.values(), 16, 17)
            if reason in reasons
        ]
        return (ranked_reasons[0] if ranked_reasons else 0 if candidates else 3), min(
            remaining_quantities, default=None
        )

    def _assign(self, claim: dict) -> bool:
        day, all_assigned = target_date(claim), True
        visit_type = (
            claim["visit_type"].lower() if claim["visit_type"] in ("E", "R") else "o"
        )
        for line in filter(_is_active_line, self.lines[claim["claim_id"]]):
            candidates = [
                {
                    "product_id": m["product_id"],
                    "policy_id": m["policy_id"],
                    "price_origin": benefit["price_origin"],
                    "limitation": benefit[f"limitation_{visit_type}"],
                    "limitation_value": benefit[
                        f"limit_{self._age(claim, day)}_{visit_type}"
                    ]
                    or 0,
                }
                for m in self.memberships[claim["insuree_id"]]
                if _is_valid_on(m, day)
                and _is_covered_on(m, day)
                and is_current(self.products.get(m["product_id"]))
                if (benefit := self._benefit(m["product_id"], line))
            ]
            candidates.sort(
                key=lambda c: (-c["limitation_value"], c["product_id"], c["policy_id"])
            )
            coinsurance, fixed = (
                _coalesce(*(c for c in candidates if c["limitation"] == limitation))
                for limitation in "CF"
            )
            price = (
                line["price_approved"] or line["price_adjusted"] or line["price_asked"]
            )
            selected = coinsurance or fixed
            if coinsurance and fixed:
                limit = fixed["limitation_value"]
                selected = (
                    fixed
                    if not limit
                    or limit > min(price, price * coinsurance["limitation_value"] / 100)
                    else coinsurance
                )
            line.update(selected or {"status": 2, "rejection_reason": 3})
            all_assigned = all_assigned and selected is not None
        return all_assigned

    def _version(self, claim: dict, line: dict) -> dict | None:
        versions = [
            product
            for product in self.products.values()
            if line["product_id"] is not None
            and line["product_id"] in (product["product_id"], product["legacy_id"])
            if _is_valid_on(product, target_date(claim))
        ]
        return min(
            versions,
            key=lambda product: (is_current(product), product["product_id"]),
            default=None,
        )

    def _room(
        self,
        claim: dict,
        policy_id: int,
        product: dict,
        care_type: str,
        limit_prefix: str,
        ledger_prefix: str,
    ) -> Decimal | None:
        candidates = [
            (limit_type, scope)
            for limit_type in ("g", care_type)
            for scope in ("treatment", "insuree", "policy")
        ]
        limit_type, scope = _coalesce(
            *(c for c in candidates if product[f"{limit_prefix}_{c[0]}_{c[1]}"])
        ) or (None, None)
        amount = limit_type and product[f"{limit_prefix}_{limit_type}_{scope}"]
        if amount and limit_prefix == "max" and product[f"max_{limit_type}_policy"]:
            amount = product[f"max_{limit_type}_policy"]
            threshold = product["threshold"]
            member_count = sum(
                _is_member(member, target_date(claim))
                for member in self.members[policy_id]
            )
            if (
                threshold is not None
                and member_count > threshold
                and (threshold or limit_type != "op")
            ):
                amount += (member_count - threshold) * (
                    product[f"extra_member_{limit_type}"] or 0
                )
                amount = min(amount, product[f"absolute_cap_{limit_type}"] or amount)
        if not amount or amount < 0:
            return None
        rows = [
            row
            for row in self.ledger
            if row["policy_id"] == policy_id and scope != "treatment"
        ]
        rows = [
            row
            for row in rows
            if scope == "policy" or row["insuree_id"] == claim["insuree_id"]
        ]
        return max(
            amount - sum(row.get(f"{ledger_prefix}_{limit_type}") or 0 for row in rows),
            0,
        )

    def _value(self, claim: dict, lines: Rows) -> dict:
        policy_id = lines[0]["policy_id"]
        product = self._version(claim, lines[0])
        day = target_date(claim)
        level = self.facilities.get(claim["facility_id"], {}).get("facility_level")
        is_inpatient = {
            "stay": day != claim["date_from"],
            "facility": level == "H",
        }.get(product["ceiling_interpretation"])
        care_type = "ip" if is_inpatient else "op"
        deductible = self._room(claim, policy_id, product, care_type, "ded", "ded") or 0
        ceiling = self._room(claim, policy_id, product, care_type, "max", "rem")
        category_cap = product.get(f"max_amount_{self._category(claim).lower()}") or 0
        deducted = cap_used = paid = Decimal(0)
        kind_order = {"item": 0, "service": 1, "lab": 2}
        for line in sorted(
            lines,
            key=lambda line: (
                kind_order.get(line["kind"], 3),
                line["kind"],
                line["line_id"],
            ),
        ):
            entries = self._list_entries(claim, line)
            limit = line["limitation_value"] or 0
            list_price = (
                (entries and entries[0]["price_override"])
                or self._billable(line).get("price")
                or 0
            )
            price = _coalesce(
                line["price_approved"],
                line["price_asked"] if line["price_origin"] == "claim" else list_price,
            )
            if line["price_approved"] is None:
                line["price_adjusted"] = price
            quantity = line["qty_approved"] or line["qty_provided"]
            amount = Decimal(max(int(quantity * price), 0))
            amount = (
                min(amount, max(quantity, 0) * limit)
                if line["limitation"] == "F" and limit > 0
                else amount
            )
            deduction = min(amount, deductible - deducted)
            amount = (amount - deduction) * (
                limit / 100 if line["limitation"] == "C" and limit > 0 else 1
            )
            amount = (
                min(amount, category_cap - cap_used) if category_cap > 0 else amount
            )
            exclusion = (self._benefit(line["product_id"], line) or {}).get(
                f"exclusion_{self._age(claim, day)}"
            )
            is_exempt = exclusion in ("B", "H" if is_inpatient else "N")
            value = (
                amount if is_exempt or ceiling is None else min(amount, ceiling - paid)
            )
            deducted = deducted + deduction
            cap_used = cap_used + amount
            paid = paid + (0 if is_exempt else value)
            line["valued"] = (
                _round_to_cents(deduction),
                _round_to_cents(amount - value),
                _round_to_cents(value),
            )
            line["exact_value"] = value
        amounts = {"ded": _round_to_cents(deducted), "rem": _round_to_cents(paid)}
        posting = {
            "claim_id": claim["claim_id"],
            "policy_id": policy_id,
            "insuree_id": claim["insuree_id"],
        }
        return posting | {
            f"{prefix}_{limit_type}": amount
            for prefix, amount in amounts.items()
            for limit_type in ("g", care_type)
        }
