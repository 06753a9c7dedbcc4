"""Registry of jobs by name, with reference SQL definitions for most of them."""

import re
from collections.abc import Callable
from importlib import resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from claimloom.plans import (
    adjudication,
    analytics,
    finance,
    indicators,
    intake,
    models,
    previews,
    reports,
    search,
    workflow,
)
from claimloom.streaming import checkins, claims, requests

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    intake,
    adjudication,
    previews,
    workflow,
    search,
    reports,
    indicators,
    finance,
    analytics,
    models,
)
_STREAMING_MODULES = (requests, checkins, claims)

JOBS: dict[str, Job] = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_INCLUDE = re.compile(r"^-- include (\w+)\n(?=(SELECT)?)", re.MULTILINE)


def sql_definition(job: Job) -> str | None:
    """Return the reference DuckDB query for the job with default parameters, or None if it has none.

    The queries favour clarity over speed, and the tests compare job output against them. Each
    ``-- include <name>`` line expands to the common table expressions in ``plans/sql/parts/<name>.sql``.
    """
    sql_path = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        _INCLUDE.sub(_included_part, sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )


def _included_part(line: re.Match) -> str:
    name, main_query_follows = line.groups()
    cte_sql = (
        resources.files("claimloom.plans") / "sql" / "parts" / f"{name}.sql"
    ).read_text("utf-8")
    return cte_sql if main_query_follows else f"{cte_sql.rstrip()},\n"
