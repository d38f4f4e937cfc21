"""Every job with a DuckDB statement returns the same rows as the statement, on the small and the odd data."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.plans.sql import statements
from tests.helpers import RAW_TABLES, diff, duck_rows, spark_rows



def job_for(name: str):
    """The job computing query ``name`` (table jobs carry a ``_job`` suffix)."""
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def test_every_statement_has_a_job():
    for name in statements():
        assert callable(job_for(name))


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_sql_statement(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(job_for(name)(spark, folder))
    want = duck_rows(statements()[name], folder, RAW_TABLES)
    assert got == want, diff(got, want)
