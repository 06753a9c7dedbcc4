"""SQL expressions for row validity, age and the Ethiopian calendar."""

IS_CURRENT = "validity_to IS NULL"
IS_CLOSED = "validity_to IS NOT NULL"

# A row is valid on a date if the start of that day falls within its validity interval.
FIRST_VALID_DAY = "date_add(CAST(validity_from - INTERVAL 1 MICROSECOND AS DATE), 1)"
LAST_VALID_DAY = "coalesce(CAST(validity_to AS DATE), DATE '9999-12-31')"

ADULT_AGE = 18

# Days from the start of Ethiopian year 0 to 1970-01-01.
_ETHIOPIAN_EPOCH = 716732


def is_adult(as_of_date: str) -> str:
    """Check whether a person born on ``dob`` is an adult on the given date. A null ``dob`` counts as adult."""
    return f"(dob IS NULL OR add_months(dob, {12 * ADULT_AGE}) <= {as_of_date})"


def ethiopian_period(timestamp: str) -> dict[str, str]:
    """Derive the Ethiopian ``period_year`` and ``period_month`` (twelve 30-day months and a short thirteenth)."""
    days = f"(unix_date(CAST({timestamp} AS DATE)) + {_ETHIOPIAN_EPOCH})"
    day_of_cycle = f"({days} % 1461)"
    leap_day = f"({day_of_cycle} DIV 1460)"
    return {
        "period_year": f"CAST(4 * ({days} DIV 1461) + {day_of_cycle} DIV 365 - {leap_day} AS INT)",
        "period_month": f"CAST(({day_of_cycle} % 365 + 365 * {leap_day}) DIV 30 + 1 AS INT)",
    }


def claim_code_year(timestamp: str) -> str:
    """Return the Ethiopian year used in claim codes, which always rolls over on 11 September."""
    day = f"CAST({timestamp} AS DATE)"
    return f"(year({day}) - IF({day} >= make_date(year({day}), 9, 11), 7, 8))"
