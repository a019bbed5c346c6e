"""Each job stated in SQL returns exactly what its SQL statement returns."""

import os

import pytest

from compare import diff, duckdb_over, rows_of_spark, rows_of_sql
from data import data_root
from wayfare import jobs
from wayfare.plans.sql_statements import all_queries

SQL = all_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, folder, name):
    data = os.path.join(data_root(), folder)
    con = duckdb_over(data)
    got = rows_of_spark(getattr(jobs, name)(spark, data))
    want = rows_of_sql(con, SQL[name])
    assert got == want, diff(got, want)
