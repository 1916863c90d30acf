"""State tables replace only what a batch touches, and end the same however arrivals are split."""

from __future__ import annotations

import datetime as dt
import os

from dexlake import sinks
from dexlake.operators.state import merge_last_wins

T0, T1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
SCHEMA = "mint string, price long, created_at timestamp, updated_at timestamp, updated_by long"


def merge(old, new):
    return merge_last_wins(old, new, "mint")


def rows(table, **kwargs):
    return {r["mint"]: (r["price"], r["created_at"], r["updated_by"]) for r in table.read(**kwargs).collect()}


def test_one_key_rewrites_one_part(spark, scratch_dir):
    table = sinks.KeyedState(spark, f"{scratch_dir}/prices", sinks.hashed("mint"))
    table.merge(spark.createDataFrame([(f"m{i}", i, T0, T0, i) for i in range(200)], SCHEMA), merge, 0)
    table.merge(spark.createDataFrame([("m7", 1000, T1, T1, 500)], SCHEMA), merge, 1)
    parts = [name for name in os.listdir(f"{scratch_dir}/prices/v=1") if name.startswith("part=")]
    assert len(parts) == 1
    found = rows(table)
    assert len(found) == 200
    assert found["m7"] == (1000, T0, 500)
    assert found["m8"] == (8, T0, 8)
    assert rows(table, below=1)["m7"] == (7, T0, 7)


def test_arrivals_at_the_same_moment_are_told_apart(spark, scratch_dir):
    early, late = ("m", 1, T0, T0, 10), ("m", 2, T0, T0, 11)
    for name, order in {"forward": (early, late), "backward": (late, early)}.items():
        table = sinks.KeyedState(spark, f"{scratch_dir}/{name}", sinks.hashed("mint"))
        for version, row in enumerate(order):
            table.merge(spark.createDataFrame([row], SCHEMA), merge, version)
        assert rows(table) == {"m": (2, T0, 11)}


def test_repeated_version_gives_the_same_rows_and_old_ones_go(spark, scratch_dir):
    table = sinks.KeyedState(spark, f"{scratch_dir}/counts", sinks.hashed("mint"))

    def add(old, new):
        return old.unionByName(new).groupBy("mint").sum("n").toDF("mint", "n")

    for version in (0, 1, 2, 2, 3):
        table.merge(spark.createDataFrame([("m", 1)], "mint string, n long"), add, version)
    assert [r["n"] for r in table.read().collect()] == [4]
    kept = [v for v in sorted(os.listdir(f"{scratch_dir}/counts")) if any("part=" in f for f in os.listdir(f"{scratch_dir}/counts/{v}"))]
    assert kept == ["v=2", "v=3"]
