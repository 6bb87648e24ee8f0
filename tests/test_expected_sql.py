"""Every job with expected-result SQL returns exactly what the SQL returns, on clean and dirty lakes."""

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import lake
from tiervault.plans import jobs, sql

# The small sample lakes, and the dirty copy (nulls, repeated rows and keys) when present.
LAKES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=LAKES)
def lake_dir(request):
    path = lake(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no lake {request.param}")
    return path


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_expected_sql(spark, lake_dir, name):
    got = rows_of_spark(getattr(jobs, name)(spark, lake_dir))
    want = rows_of_duck(duck(lake_dir), sql.load(name))
    assert got == want, diff(got, want)
