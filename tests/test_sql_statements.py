"""Every job that has an independent DuckDB statement returns exactly its rows."""

from __future__ import annotations

import pytest

from dexlake.plans import queries as jobs
from dexlake.plans.oracle import ORACLE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)
