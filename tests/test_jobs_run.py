"""Every job runs over the odd tables (nulls, repeated rows and keys) with a stable schema."""

from __future__ import annotations

import inspect

import pytest

from dexlake.plans import queries as jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and [n for n, p in inspect.signature(fn).parameters.items() if p.default is inspect.Parameter.empty] == ["spark", "root"]
)


def test_every_job_is_listed():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    schema = df.schema
    assert df.count() >= 0
    assert getattr(jobs, name)(spark, odd).schema == schema
