"""Update versioned tables. An updated row keeps its ID, and its previous version is archived under a new ID.

A *changes* DataFrame has the keys of the row to update, ``requested_at`` and one patch per column that may
change (see ``build_patches``). If it has a ``request_id``, a row may have multiple changes, applied in request
order. Otherwise, each row has at most one change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import REQUEST_ORDER
from claimloom.functions.text import deterministic_uuid
from claimloom.operators.core.identifiers import highest_id, with_new_ids
from claimloom.operators.core.ordering import last_of, with_running_aggregates
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.tables import Tables

LINE_KEY = ("kind", "line_id")

_PATCH, _EARLIER_PATCH = "set_", "_earlier_"


def build_patches(condition: str = "true", **exprs: str) -> list[Column]:
    """Build patches that set each named column to its SQL expression, even if null, where ``condition`` holds."""
    return aliased_exprs(
        **{
            _PATCH + name: f"IF({condition}, struct({expr} AS value), NULL)"
            for name, expr in exprs.items()
        }
    )


def build_non_null_patches(**exprs: str) -> list[Column]:
    """Build patches that set each named column to its SQL expression, skipping null values."""
    return [
        build_patches(f"{expr} IS NOT NULL", **{name: expr})[0]
        for name, expr in exprs.items()
    ]


def patched_value(col_name: str, patch_prefix: str = _PATCH) -> str:
    """Return a SQL expression for the column's value after applying its patch, if any."""
    return f"IF({patch_prefix}{col_name} IS NULL, {col_name}, {patch_prefix}{col_name}.value)"


def build_version_history(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest version of every row. Updated rows are valid from their last change."""
    return all_versions(df, changes, keys).where("NOT replaced").selectExpr(*df.columns)


def all_versions(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the changes and return every version of each row, including the original.

    All but the latest version are flagged as ``replaced`` and include the columns of the change that supersedes them.
    """
    changes, patched_cols = _prepare_changes(changes, df, keys)
    if "request_id" in changes.columns:
        # Append a no-op sentinel change per key to produce the row's final version.
        sentinels = changes.select(*keys).distinct().selectExpr("*", "true AS _last")
        cumulative_patches = with_running_aggregates(
            changes.selectExpr("*", "false AS _last").unionByName(
                sentinels, allowMissingColumns=True
            ),
            keys,
            ["_last", *REQUEST_ORDER],
            **{_EARLIER_PATCH + name: last_of(_PATCH + name) for name in patched_cols},
        )
    else:
        cumulative_patches = changes.selectExpr(
            "*", "explode(array(false, true)) AS _last"
        ).selectExpr(
            "*",
            *(
                f"IF(_last, {_PATCH}{name}, NULL) AS {_EARLIER_PATCH}{name}"
                for name in patched_cols
            ),
        )
    patched_exprs = {name: patched_value(name, _EARLIER_PATCH) for name in patched_cols}
    # Another job may have updated the row after this request was made, and validity_from must never decrease.
    patched_exprs["validity_from"] = (
        f"greatest(validity_from, {patched_exprs['validity_from']})"
    )
    return (
        df.join(cumulative_patches, list(keys), "left")
        .withColumns(columns(replaced="_last IS FALSE", **patched_exprs))
        .drop("_last", *(_EARLIER_PATCH + name for name in patched_cols))
    )


def overwrite(
    df: DataFrame, updates: DataFrame, keys: Sequence[str] = ("claim_id",)
) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``updates``, without creating a new version."""
    update_cols = [name for name in updates.columns if name not in keys]
    update_structs = updates.selectExpr(
        *keys, f"struct({', '.join(update_cols)}) AS _update"
    )
    select_exprs = [
        (
            f"IF(_update IS NULL, {name}, CAST(_update.{name} AS {dtype})) AS {name}"
            if name in update_cols
            else name
        )
        for name, dtype in df.dtypes
    ]
    return df.join(update_structs, list(keys), "left").selectExpr(*select_exprs)


def with_archive_ids(changes: DataFrame, tables: Tables) -> DataFrame:
    """Assign each claim change the ``archive_id`` under which the superseded version will be stored."""
    keys = [name for name in ("claim_id", "request_id") if name in changes.columns]
    return with_new_ids(changes, keys, "archive_id", highest_id(tables, "claims"))


def revise_claims(claims: DataFrame, changes: DataFrame, tables: Tables) -> DataFrame:
    """Apply changes to claims and return the resulting claims plus one archived version per change."""
    if "archive_id" not in changes.columns:
        changes = with_archive_ids(changes, tables)
    archive_uuid = deterministic_uuid("concat(claim_uuid, '/', archive_id)")
    versions = all_versions(claims, changes, ["claim_id"])
    return _archive_replaced(
        versions,
        "claims",
        claim_id="archive_id",
        legacy_id="claim_id",
        claim_uuid=archive_uuid,
    )


def revise_lines(
    lines: DataFrame, changes: DataFrame, max_used_id: Column
) -> DataFrame:
    """Apply line changes, each with its claim's ``archive_id``, archiving old versions under IDs above ``max_used_id``."""
    changes_with_ids = with_new_ids(
        changes, ["archive_id"], "new_id", max_used_id, then_by=LINE_KEY
    )
    versions = all_versions(lines, changes_with_ids, LINE_KEY)
    return _archive_replaced(
        versions,
        "claim_lines",
        line_id="new_id",
        legacy_id="line_id",
        claim_id="archive_id",
    )


def _archive_replaced(
    versions: DataFrame, table_name: str, **overrides: str
) -> DataFrame:
    overrides["validity_to"] = (
        "coalesce(validity_to, greatest(requested_at, validity_from))"
    )
    return conform_to_schema(
        versions,
        table_name,
        **{name: f"IF(replaced, {expr}, {name})" for name, expr in overrides.items()},
    )


def _prepare_changes(
    changes: DataFrame, df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the changes, with a ``validity_from`` patch and no conflicting columns, and the patched column names."""
    timestamped = changes.select("*", *build_patches(validity_from="requested_at"))
    patched_cols = [
        name.removeprefix(_PATCH)
        for name in timestamped.columns
        if name.startswith(_PATCH)
    ]
    return (
        timestamped.drop(
            *set(df.columns).intersection(timestamped.columns).difference(keys)
        ),
        patched_cols,
    )
