"""Build and update the components of package lines.

A line stores its components with integer quantities. ``claim_components`` has one row per component of
every line written by a request, and preserves the exact quantities that were submitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import columns, aliased_exprs
from claimloom.functions.terms import REQUEST_ORDER, REQUEST_SORT_KEY
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import last_of, with_running_aggregates
from claimloom.operators.intake.forms import build_code_lookup
from claimloom.sources.schemas import TABLES, conform_to_schema
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

QUANTITY_FIELDS = ("qty_provided", "qty_displayed")
NUMERIC_FIELDS = (*QUANTITY_FIELDS, "price_asked")

# Casts an array of exact ``components`` to the type stored in ``claim_lines``.
STORED_COMPONENTS = f"try_cast(components AS {TABLES['claim_lines']['components']})"

_PARENT_LINE_KEY = ["line_kind", "line_id"]
_COMPONENT_KEY = [*_PARENT_LINE_KEY, "kind", "code"]
_FIRST_LISTED_TYPE = (
    "STRUCT<turn: STRUCT<requested_at: TIMESTAMP_NTZ, request_id: BIGINT>, place: INT>"
)


def build_component_rows(lines: DataFrame, tables: Tables) -> DataFrame:
    """Build ``claim_components`` rows from lines with exact ``components``, looking up each ``billable_id``."""
    codes = build_code_lookup(tables).where("code_table = 'medical_codes'")
    components = (
        _parts(lines)
        .where("part IS NOT NULL")
        .select("claim_id", *_PARENT_LINE_KEY, "component_no", "part.*")
    )
    resolved = components.join(
        codes.selectExpr("kind", "code", "code_id AS billable_id"),
        ["kind", "code"],
        "left",
    )
    return conform_to_schema(resolved, "claim_components")


def revise_components(
    changes: DataFrame,
    lines: DataFrame,
    exact_components: DataFrame,
    updatable_fields: Sequence[str],
    may_add: bool,
) -> DataFrame:
    """Return a line's exact ``components`` after each request that changes it, omitting lines with no components.

    Components are matched on kind and code. Components and fields that a request omits keep their previous
    values. ``listed_value`` sums displayed quantity times price over the request's matched components.

    Args:
        changes: The ``listed`` components per request and line. For duplicates, the last one is used.
        lines: The stored lines.
        exact_components: The ``claim_components`` rows for those lines, if any.
        updatable_fields: The numeric fields that a request may update.
        may_add: Whether to append, rather than ignore, listed components that are not on the line.
    """
    requests = changes.selectExpr(
        *REQUEST_ORDER, "claim_id", "kind AS line_kind", "line_id", "listed"
    )
    updates = (
        requests.selectExpr("*", "posexplode(listed) AS (place, part)")
        .groupBy(*REQUEST_ORDER, *_PARENT_LINE_KEY, "part.kind", "part.code")
        .agg(*aliased_exprs(given="max_by(part, place)", place="min(place)"))
    )
    exact_values = exact_components.selectExpr(
        *_PARENT_LINE_KEY,
        "component_no",
        f"struct(kind, code, {', '.join(NUMERIC_FIELDS)}) AS as_sent",
    )
    components = (
        _parts(lines)
        .join(exact_values, [*_PARENT_LINE_KEY, "component_no"], "left")
        .selectExpr(
            *_PARENT_LINE_KEY,
            "part.kind",
            "part.code",
            "component_no",
            "coalesce(as_sent, part) AS stored",
        )
        .withColumns(columns(since=f"CAST(NULL AS {_FIRST_LISTED_TYPE})"))
    )
    if may_add:
        first_listed = aliased_exprs(
            since=f"min(struct({REQUEST_SORT_KEY} AS turn, place))"
        )
        new_components = (
            join_summary(updates, components, _COMPONENT_KEY, "left_anti")
            .groupBy(*_COMPONENT_KEY)
            .agg(*first_listed)
        )
        components = components.unionByName(new_components, allowMissingColumns=True)

    components_per_request = (
        requests.drop("listed")
        .join(components, _PARENT_LINE_KEY)
        .where(f"since IS NULL OR since.turn <= {REQUEST_SORT_KEY}")
    )
    prior_value_aggs = {
        f"earlier_{name}": last_of(f"given.{name}") for name in updatable_fields
    }
    states = materialize(
        join_summary(components_per_request, updates, [*REQUEST_ORDER, *_COMPONENT_KEY])
    )
    field_exprs = ", ".join(
        (
            f"coalesce(given.{name}, earlier_{name}, stored.{name}) AS {name}"
            if name in updatable_fields
            else f"stored.{name}"
        )
        for name in NUMERIC_FIELDS
    )
    component_expr = (
        f"IF(stored IS NULL AND since IS NULL, NULL, struct(kind, code, {field_exprs}))"
    )
    return materialize(
        with_running_aggregates(
            states, [*_COMPONENT_KEY, "component_no"], REQUEST_ORDER, **prior_value_aggs
        )
        .groupBy(*REQUEST_ORDER, "claim_id", *_PARENT_LINE_KEY)
        .agg(
            *aliased_exprs(
                components=f"sort_array(collect_list(struct(since, component_no, {component_expr} AS part))).part",
                listed_value="sum(given.qty_displayed * given.price_asked)",
            )
        )
        .withColumnRenamed("line_kind", "kind")
    )


def upsert_components(
    exact_components: DataFrame, upserted_lines: DataFrame, tables: Tables
) -> DataFrame:
    """Upsert ``claim_components``, replacing each upserted line's rows with those from its latest request."""
    latest = upserted_lines.where("components IS NOT NULL").groupBy(
        "claim_id", "kind", "line_id"
    )
    latest = latest.agg(
        *aliased_exprs(components=f"max_by(components, {REQUEST_SORT_KEY})")
    )
    unchanged = exact_components.join(
        latest.withColumnRenamed("kind", "line_kind"), _PARENT_LINE_KEY, "left_anti"
    )
    return unchanged.unionByName(build_component_rows(latest, tables))


def _parts(lines: DataFrame) -> DataFrame:
    exploded = lines.selectExpr(
        "claim_id",
        "kind AS line_kind",
        "line_id",
        "posexplode(components) AS (place, part)",
    )
    return exploded.selectExpr("* EXCEPT (place)", "place + 1 AS component_no")
