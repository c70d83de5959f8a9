"""Every job that has a SQL statement of its result returns the same rows as the SQL on DuckDB.

Run on the smallest scale and on the folder of odd rows (nulls, repeated
rows, repeated keys), where the null handling of the cleaning rules shows.
"""

from __future__ import annotations

import pytest

from scanlake import catalog
from tests.conftest import assert_same_rows

CASES = sorted(catalog.result_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_small(spark, small_dir, name, sql):
    df = catalog.JOBS[name](spark, small_dir)
    assert_same_rows(df, small_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_odd(spark, odd_dir, name, sql):
    df = catalog.JOBS[name](spark, odd_dir)
    assert_same_rows(df, odd_dir, sql)
