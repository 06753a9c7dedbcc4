"""Tests that every job with a reference SQL definition returns exactly the same rows, even on dirty data."""

import pytest

from claimloom.catalog import JOBS, sql_definition
from tests.support.tables import assert_same_rows, connect, query

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]

# Jobs with separate handling for skewed keys that have too many rows for one task.
SPLITTING_JOBS = [
    "apply_claim_edits",
    "apply_reviews",
    "assign_fiscal_codes",
    "change_claim_status",
    "check_restore_limits",
    "load_claim_tables",
    "month_end_backlog",
    "return_claims",
    "same_diagnosis_claims",
    "status_transition_audit",
]


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, run, scrambled):
    for item in request.session.items:
        if item.module is request.module:
            run.start(source=scrambled, **item.callspec.params)


@pytest.mark.parametrize(
    ("name", "max_rows"),
    [(name, None) for name in JOBS_WITH_SQL] + [(name, 4) for name in SPLITTING_JOBS],
)
def test_job_matches_sql_definition(name, max_rows, run, scrambled):
    expected = query(connect(scrambled), sql_definition(JOBS[name]))
    assert expected
    assert_same_rows(run(name, scrambled, max_rows).rows, expected)
