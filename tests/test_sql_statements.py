"""Every job with an SQL statement returns exactly the statement's rows (as a multiset)."""

import os

import pytest

import compare
from chatfunnel import jobs
from chatfunnel.sql import statements

NAMES = sorted(n for n in statements() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = compare.rows_of_spark(getattr(jobs, name)(spark, base))
    want = compare.rows_of_sql(compare.duck(base), statements()[name])
    assert got == want, compare.diff(got, want)
