"""Exact fixed-point helpers against Python's unbounded integers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dexlake.functions.arith import floor_div, scaled_floor_div, to_i64

U64_MAX = 2**64 - 1
I64_MAX = 2**63 - 1


def _cases(seed: int, n: int):
    rnd = random.Random(seed)
    edge_n = [0, 1, 2, 17, U64_MAX, U64_MAX - 1, 2**63, 10**19]
    edge_d = [1, 2, 3, U64_MAX, 2**63, 10**18 + 7]
    for _ in range(n):
        num = rnd.choice(edge_n + [rnd.randrange(U64_MAX), rnd.randrange(10**6), rnd.randrange(10**12)])
        den = rnd.choice(edge_d + [rnd.randrange(1, U64_MAX), rnd.randrange(1, 10**6), rnd.randrange(1, 10**12)])
        yield num, den, rnd.randrange(0, 39)


def test_scaled_floor_div_is_exact(spark):
    rows = list(_cases(7, 2000))
    df = spark.createDataFrame([(str(a), str(b), e) for a, b, e in rows], "n string, d string, e int")
    n, d = F.col("n").cast("decimal(20,0)"), F.col("d").cast("decimal(20,0)")
    got = df.select("n", "d", "e", scaled_floor_div(n, d, F.col("e")).cast("string").alias("q")).collect()
    for r in got:
        exact = int(r.n) * 10**r.e // int(r.d)
        assert r.q == (str(exact) if exact <= I64_MAX else None), r


def test_floor_div_and_narrowing(spark):
    rows = [("7", "2"), ("18446744073709551615", "1"), ("0", "5"), ("5", "0")]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = F.col("a").cast("decimal(20,0)"), F.col("b").cast("decimal(20,0)")
    got = df.select(floor_div(a, b).cast("string").alias("q"), to_i64(a).alias("n")).collect()
    assert [r.q for r in got] == ["3", "18446744073709551615", "0", None]
    assert [r.n for r in got] == [7, None, 0, 5]
