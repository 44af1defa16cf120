"""Every job that has a DuckDB statement returns exactly its rows, on the
small tables and on the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from taskweave import jobs
from taskweave.operators import statements

from tests.oracle import assert_same

NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), statements()[name], small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), statements()[name], odd_dir)
