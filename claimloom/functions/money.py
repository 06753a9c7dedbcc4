"""Exact decimal arithmetic that rounds once, half away from zero."""

# Integral type wide enough for any sum of stored amounts; a 64-bit integer could overflow.
HUNDREDTHS_TYPE = "DECIMAL(30,0)"


def round_to_cents(amount: str) -> str:
    """Round the amount to two decimal places."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def try_cast_amount(amount: str) -> str:
    """Cast a request total to the storage type, or return null on overflow (see ``overflow_amount``)."""
    return f"try_cast({amount} AS DECIMAL(18,2))"


def overflow_amount(amount: str) -> str:
    """Return the amount if it overflows the storage type, otherwise null."""
    return f"IF({try_cast_amount(amount)} IS NULL, {amount}, NULL)"


def to_precise_decimal(amount: str, cast: str = "CAST") -> str:
    """Cast the amount to a decimal with enough scale for valuation and enough headroom to add without rounding."""
    return f"{cast}({amount} AS DECIMAL(28,8))"


def total(amount: str, where: str | None = None) -> str:
    """Build a sum aggregate rounded to cents, defaulting to 0 when there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return round_to_cents(f"coalesce(sum({amount}){filter_clause}, 0)")


def sum_amounts(array_expr: str, amount_lambda: str) -> str:
    """Sum a SQL lambda's results, with up to four decimal places, over an array. Nulls count as 0."""
    return (
        f"coalesce(aggregate(transform({array_expr}, {amount_lambda}), CAST(0 AS DECIMAL(37,4)), "
        "(so_far, part) -> CAST(so_far + coalesce(part, 0) AS DECIMAL(37,4))), 0)"
    )


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient rounded to two decimal places, or null if the denominator is 0.

    Uses truncating division because decimal division rounds, and double rounding can be off by a cent.
    """
    return round_to_cents(
        f"((({numerator}) * 1000) DIV nullif({denominator}, 0)) * 0.001"
    )


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, rounded to two decimal places."""
    return ratio(f"({numerator}) * 100", denominator)


def to_hundredths(amount: str) -> str:
    """Convert an amount or quantity with two decimal places to integer hundredths."""
    return f"CAST({amount} * 100 AS {HUNDREDTHS_TYPE})"


def from_hundredths(hundredths: str) -> str:
    """Convert integer hundredths back to a decimal; the inverse of ``to_hundredths``."""
    return f"({hundredths} * 0.01)"
