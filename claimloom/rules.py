"""Business rule configuration that varies by insurance scheme."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Settings for intake, adjudication and the workflow.

    Attributes:
        max_code_length: Maximum length of a claim code supplied by a sender.
        max_extra_diagnoses: Maximum number of secondary diagnoses on a form.
        detailed_forms: Whether JSON forms may also include referrals, care type, pre-authorisation, a JSON
            extension and lab results. Otherwise these are ignored like any unknown field.
        explain_lab_quantities: Whether lab tests, like services, require an explanation for quantities above 1.
        max_restores: Maximum number of times a rejected claim can be restored; None means unlimited.
        code_digits: Width of the sequence number in generated claim codes.
        validate: Whether the rejection rules are enabled.
        strict_category_counts: Whether reaching a category's count cap rejects every line of the claim.
            Rejected lines then also get an approved quantity of 0.
        verify_packages: Whether package lines are checked against their definition when priced.
        flag_amount: Claimed amount above which a claim transitions to flagged instead of checked.
        flag_checkins: A claim is also flagged if its insuree has at least this many recent check-ins.
        flag_days: Lookback window for recent check-ins, in days before the visit.
    """

    max_code_length: int = 20
    max_extra_diagnoses: int = 4
    detailed_forms: bool = False
    explain_lab_quantities: bool = False
    max_restores: int | None = None
    code_digits: int = 9
    validate: bool = True
    strict_category_counts: bool = False
    verify_packages: bool = False
    flag_amount: Decimal = Decimal(10000)
    flag_checkins: int = 3
    flag_days: int = 30


DEFAULT_RULES = Rules()
