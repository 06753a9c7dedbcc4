"""Validate supplied claim codes and generate gap-free sequential ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, first_match, null_as_false, aliased_exprs
from claimloom.functions.terms import REQUEST_SORT_KEY
from claimloom.operators.core.grouping import semi_join, join_summary
from claimloom.operators.core.ordering import with_row_number


def with_code_taken(
    forms: DataFrame, claims: DataFrame, valid_condition: str
) -> DataFrame:
    """Add ``code_taken``, which is true if a current claim or an earlier accepted form uses the form's code.

    ``valid_condition`` matches forms that pass every check other than code uniqueness. The first such form
    for a code is assigned it, so forms do not need to be validated sequentially.
    """
    forms_with_code = forms.withColumns(columns(code="body.code"))
    existing_codes = semi_join(
        claims.where(IS_CURRENT), forms_with_code, "code"
    ).select("code")
    code_usage = (
        forms_with_code.where(valid_condition)
        .selectExpr("code", f"{REQUEST_SORT_KEY} AS turn")
        .unionByName(existing_codes, allowMissingColumns=True)
        .groupBy("code")
        .agg(*aliased_exprs(stored="bool_or(turn IS NULL)", first_turn="min(turn)"))
    )
    is_taken = null_as_false(f"stored OR first_turn < {REQUEST_SORT_KEY}")
    return join_summary(forms_with_code, code_usage, ["code"]).selectExpr(
        *forms_with_code.columns, f"{is_taken} AS code_taken"
    )


def audit_codes(claims: DataFrame, max_length: int) -> DataFrame:
    """Return claims whose code would fail intake validation, with the ``problem`` and the first claim to use it."""
    code_usage = claims.groupBy("code").agg(
        *aliased_exprs(first_holder_id="min(claim_id)", holders="count(*)")
    )
    error_conditions = {
        "no_code": "code = ''",
        "long_code": f"length(code) > {int(max_length)}",
        "duplicate_code": "claim_id > first_holder_id",
    }
    return (
        join_summary(claims, code_usage, ["code"])
        .selectExpr(
            "claim_id",
            "code",
            f"{first_match(error_conditions)} AS problem",
            "first_holder_id",
            "holders",
        )
        .where("problem IS NOT NULL")
    )


def with_next_codes(
    df: DataFrame,
    claims: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    digits: int,
) -> DataFrame:
    """Add sequential codes per ``prefix``, continuing from that prefix's highest number among current claims."""
    max_sequences = (
        claims.where(IS_CURRENT)
        .select(
            *aliased_exprs(
                prefix=_code_prefix_expr(digits),
                sequence=f"try_cast(right(code, {digits}) AS BIGINT)",
            )
        )
        .groupBy("prefix")
        .agg(*aliased_exprs(highest="max(sequence)"))
    )
    numbered = join_summary(
        with_row_number(df, ["prefix"], order_by, "number"), max_sequences, ["prefix"]
    )
    code_expr = (
        f"concat(prefix, format_string('%0{digits}d', coalesce(highest, 0) + number))"
    )
    return numbered.selectExpr(*df.columns, f"{code_expr} AS {output_col}")


def assign_fiscal_codes(
    batch: DataFrame, claims: DataFrame, fiscal_years: DataFrame, digits: int
) -> DataFrame:
    """Generate a ``new_code`` for each batch claim without a fiscal code; null if no fiscal year covers its date.

    ``fiscal_years`` has one ``prefix`` for each date range from ``first_day`` to ``last_day``.
    """
    prefix_by_date = (
        fiscal_years.selectExpr(
            "prefix",
            "first_day",
            "explode(sequence(first_day, last_day)) AS date_claimed",
        )
        .groupBy("date_claimed")
        .agg(*aliased_exprs(prefix="max_by(prefix, first_day)"))
    )
    uncoded_claims = (
        batch.selectExpr(
            "claim_id", "date_claimed", f"{_code_prefix_expr(digits)} AS prefix"
        )
        .join(fiscal_years, "prefix", "left_anti")
        .drop("prefix")
        .join(prefix_by_date, "date_claimed", "left")
    )
    coded_claims = with_next_codes(
        uncoded_claims, claims, ["date_claimed", "claim_id"], "new_code", digits
    )
    return coded_claims.select("claim_id", "new_code")


def _code_prefix_expr(digits: int) -> str:
    """Return SQL that extracts the prefix of ``code``, or null if it does not end in a sequence number."""
    return rf"IF(code RLIKE r'[0-9]{{{digits}}}\z', left(code, length(code) - {digits}), NULL)"
