"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | Decimal | date | datetime


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping from keyword arguments, for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def literal(value: Constant) -> str:
    """Format a code, number, date or timestamp as a SQL literal. Use ``F.lit`` for caller-supplied free text."""
    match value:
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Decimal():
            return f"{value:f}BD"
        case int():
            return str(int(value))
        case str() if not set(value) & set("'\\$"):
            return f"'{value}'"
    raise ValueError(f"cannot write {value!r} as a SQL literal")


def is_in(expression: str, values: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate that tests the expression against the values."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def null_as_false(condition: str) -> str:
    """Coalesce a null condition to false so that it can be safely negated or stored."""
    return f"coalesce({condition}, false)"


def first_match(
    conditions: Mapping[Constant, str], otherwise: Constant | None = None
) -> str:
    """Build a ``CASE`` expression that returns the first key whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(key)}" for key, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def switch(
    expression: str, results: Mapping[Constant, str | int], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that maps the value of ``expression`` to its SQL result."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in results.items()
    )
    return f"CASE {expression} {branches} ELSE {otherwise} END"
