"""Reference codes for the claim tables: statuses, reasons, categories and workflow transitions."""

from enum import IntEnum


class ClaimStatus(IntEnum):
    """Workflow status of a claim."""

    REJECTED = 1
    ENTERED = 2
    CHECKED = 4
    PROCESSED = 8
    VALUATED = 16
    RETURNED_FROM_FACILITY = 17
    RETURNED_FROM_BRANCH = 18
    SUBMITTED_TO_HEAD = 19
    RESUBMITTED_TO_HEAD = 20
    RESUBMITTED_TO_BRANCH = 21
    FLAGGED = 22
    REIMBURSED = 23


class ReviewStatus(IntEnum):
    """Status of a claim's medical review or patient feedback."""

    IDLE = 1
    SKIPPED = 2
    SELECTED = 4
    DELIVERED = 8
    BYPASSED = 16


class LineStatus(IntEnum):
    """Adjudication status of a claim line."""

    PASSED = 1
    REJECTED = 2


class RejectionReason(IntEnum):
    """Reason code for a rejected line or claim."""

    MEDICAL_REVIEW = -1
    NONE = 0
    INVALID_BILLABLE = 1
    NOT_LISTED = 2
    NO_PRODUCT = 3
    PATIENT_CATEGORY = 4
    FREQUENCY = 5
    INSUREE = 7
    DATES = 9
    CARE_TYPE = 10
    MAX_ADMISSIONS = 11
    MAX_VISITS = 12
    MAX_CONSULTATIONS = 13
    MAX_SURGERIES = 14
    MAX_DELIVERIES = 15
    QUANTITY = 16
    WAITING_PERIOD = 17
    MAX_ANTENATAL = 19
    AMOUNT_TOO_LARGE = 20
    NO_COVER = 21


class IntakeError(IntEnum):
    """Error code for an XML claim rejected at intake."""

    UNREADABLE = -1
    NONE = 0
    FACILITY = 1
    DUPLICATE_CODE = 2
    INSUREE = 3
    END_BEFORE_START = 4
    DIAGNOSIS = 5
    ZERO_TOTAL = 6
    ITEM = 7
    SERVICE = 8
    ADMINISTRATOR = 9


class PatientBit(IntEnum):
    """Flags in a billable's patient category bitmask."""

    MALE = 1
    FEMALE = 2
    ADULT = 4
    CHILD = 8


# Maps each claim status to its valid next statuses.
ALLOWED_TRANSITIONS = {
    2: (19,),
    4: (8, 16, 22),
    16: (23,),
    17: (20,),
    18: (20,),
    19: (4, 17, 21),
    20: (4, 17, 21),
    21: (1, 8, 16, 18, 22),
    22: (1, 8, 16, 18),
}

# Claim line kinds, in valuation and print order.
LINE_KINDS = ("item", "service", "lab")

# Care categories by priority: surgery, delivery, antenatal, hospitalisation, consultation, other, visit.
CATEGORIES = ("S", "D", "A", "H", "C", "O", "V")

# Categories for which a product can cap the amount per claim.
CAPPED_CATEGORIES = ("S", "D", "A", "H", "C")

# Categories for which a product can cap the claim count, mapped to the rejection reason once the cap is reached.
COUNTED_CATEGORIES = {
    "H": RejectionReason.MAX_ADMISSIONS,
    "V": RejectionReason.MAX_VISITS,
    "C": RejectionReason.MAX_CONSULTATIONS,
    "S": RejectionReason.MAX_SURGERIES,
    "D": RejectionReason.MAX_DELIVERIES,
    "A": RejectionReason.MAX_ANTENATAL,
}
