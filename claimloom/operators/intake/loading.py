"""Convert extracts, where every archived row has its own id, to tables keyed by stable id and version."""

from pyspark.sql import DataFrame

from claimloom.functions.sql import columns
from claimloom.functions.terms import ORIGINAL_CLAIM_ID
from claimloom.operators.core.ordering import with_row_number


def version_claims(extract: DataFrame) -> DataFrame:
    """Key claim rows by stable ``claim_id`` and 1-based ``version``, keeping each row's own id as ``source_id``."""
    keyed = extract.withColumns(
        columns(
            source_id="claim_id",
            claim_id=ORIGINAL_CLAIM_ID,
            is_open="validity_to IS NULL",
        )
    )
    versioned = with_row_number(
        keyed,
        ["claim_id"],
        ["validity_from", "is_open", "validity_to", "source_id"],
        "version",
    )
    return versioned.selectExpr(
        "claim_id",
        "CAST(version AS INT) AS version",
        "* EXCEPT (claim_id, version, legacy_id, is_open)",
    )


def version_lines(extract: DataFrame, versioned_claims: DataFrame) -> DataFrame:
    """Assign lines stable ids and a ``line_key`` that is unique across kinds. Lines with no claim are dropped."""
    parent_claims = versioned_claims.selectExpr(
        "source_id AS source_claim_id", "claim_id", "version AS claim_version"
    )
    return extract.selectExpr(
        "concat(kind, ':', line_id) AS line_key",
        "coalesce(legacy_id, line_id) AS line_id",
        "line_id AS source_line_id",
        "claim_id AS source_claim_id",
        "* EXCEPT (line_id, legacy_id, claim_id)",
    ).join(parent_claims, "source_claim_id")
