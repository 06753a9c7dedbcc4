"""Referential integrity checks for the foreign keys between tables."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import first_match, literal, aliased_exprs
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.schemas import SCHEME_TABLES

FOREIGN_KEY_STATES = ("unset", "to_current", "to_closed", "broken")


class ForeignKey(NamedTuple):
    """A column that references the ``target`` table's id. Medical code ids are scoped by ``kind``, a SQL expression."""

    column: str
    target: str
    kind: str = "''"


FOREIGN_KEYS = {
    "claims": [
        ForeignKey("insuree_id", "insurees"),
        ForeignKey("facility_id", "facilities"),
        ForeignKey("admin_id", "staff"),
        ForeignKey("diagnosis_id", "medical_codes", "'diagnosis'"),
        ForeignKey("legacy_id", "claims"),
    ],
    "claim_lines": [
        ForeignKey("claim_id", "claims"),
        ForeignKey("billable_id", "medical_codes", "kind"),
        ForeignKey("product_id", "products"),
    ],
    "claim_ledger": [
        ForeignKey("claim_id", "claims"),
        ForeignKey("insuree_id", "insurees"),
    ],
    "policy_members": [
        ForeignKey("insuree_id", "insurees"),
        ForeignKey("product_id", "products"),
    ],
    "insurees": [
        ForeignKey("home_facility_id", "facilities"),
        ForeignKey("family_village_id", "locations"),
    ],
    "checkins": [ForeignKey("insuree_id", "insurees")],
    "facilities": [ForeignKey("location_id", "locations")],
    "locations": [ForeignKey("parent_id", "locations")],
    "staff": [ForeignKey("facility_id", "facilities")],
}

_SOURCE_KEY = ["table_name", "column_name"]
_TARGET_KEY = ["target", "target_kind", "target_id"]


def get_id_column(table: str) -> str:
    return next(iter(SCHEME_TABLES[table]))


def resolve_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row ``count`` and ``state`` per foreign key and distinct value, aggregating before the join."""
    targets = (
        tables[name].select(
            *aliased_exprs(
                target=literal(name),
                target_kind="kind" if name == "medical_codes" else "''",
                target_id=get_id_column(name),
                current=IS_CURRENT,
            )
        )
        for name in sorted(
            {fk.target for foreign_keys in FOREIGN_KEYS.values() for fk in foreign_keys}
        )
    )
    state = first_match(
        {
            "unset": "target_id IS NULL",
            "to_current": "current",
            "to_closed": "NOT current",
        },
        "broken",
    )
    value_counts = (
        _extract_foreign_key_values(tables).groupBy(*_SOURCE_KEY, *_TARGET_KEY).count()
    )
    return value_counts.join(
        reduce(DataFrame.union, targets), _TARGET_KEY, "left"
    ).select("*", *aliased_exprs(state=state))


def summarise_foreign_keys(resolved: DataFrame) -> DataFrame:
    """Return each foreign key's ``row_count`` and counts by ``FOREIGN_KEY_STATES``, including for empty tables."""
    values_sql = ", ".join(
        f"('{table}', '{fk.column}')"
        for table, foreign_keys in FOREIGN_KEYS.items()
        for fk in foreign_keys
    )
    all_foreign_keys = resolved.sparkSession.sql(f"VALUES {values_sql}").toDF(
        *_SOURCE_KEY
    )
    state_counts = {
        state: f"coalesce(sum(count) FILTER (WHERE state = '{state}'), 0)"
        for state in FOREIGN_KEY_STATES
    }
    combined = resolved.unionByName(all_foreign_keys, allowMissingColumns=True)
    return combined.groupBy(*_SOURCE_KEY).agg(
        *aliased_exprs(row_count="coalesce(sum(count), 0)", **state_counts)
    )


def find_orphaned_rows(
    tables: Mapping[str, DataFrame], resolved: DataFrame
) -> DataFrame:
    """Return each row and column with a broken foreign key. Lines are identified by ``row_kind`` and ``row_id``."""
    return join_summary(
        _extract_foreign_key_values(tables),
        resolved.where("state = 'broken'"),
        [*_SOURCE_KEY, *_TARGET_KEY],
        "left_semi",
    )


def _extract_foreign_key_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted_tables = []
    for name, foreign_keys in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{fk.column}', '{fk.target}', {fk.kind}, {fk.column}"
            for fk in foreign_keys
        )
        unpivoted_tables.append(
            tables[name].selectExpr(
                f"'{name}' AS table_name",
                f"{'kind' if name == 'claim_lines' else 'STRING(NULL)'} AS row_kind",
                f"{get_id_column(name)} AS row_id",
                f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, {', '.join(_TARGET_KEY)})",
            )
        )
    return reduce(DataFrame.union, unpivoted_tables)
