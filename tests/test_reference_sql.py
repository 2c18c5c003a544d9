"""Every job that has a reference SQL file returns exactly the rows that SQL returns."""

import pytest

from prospecta.jobs import catalog
from prospecta.jobs.reference_sql import available, load
from tests.compare import assert_same, duck

NAMES = [n for n in available() if n in catalog.JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = catalog.JOBS[name](spark, sf001)
    assert_same(df, duck(sf001), load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = catalog.JOBS[name](spark, odd_dir)
    assert_same(df, duck(odd_dir), load(name))
