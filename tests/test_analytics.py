"""Analytics jobs without a fixed SQL statement, checked against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from dexlake.operators import analytics as an
from dexlake.operators import envelopes as env
from dexlake.plans import queries as jobs
from dexlake.sources.tables import read_table
from tests.conftest import data_dir


def test_approx_unique_traders_is_close_to_exact(spark):
    root = data_dir("sf0.1")
    got = jobs.approx_unique_traders(spark, root)
    events = env.trade_events(read_table(spark, root, "bus_messages"))
    exact = events.groupBy("mint", an.utc_date(F.col("ts")).alias("day")).agg(F.countDistinct("signer").alias("exact"))
    rows = got.join(exact, ["mint", "day"], "full_outer").collect()
    assert rows and all(r.traders is not None and r.exact is not None for r in rows)
    small = [r for r in rows if r.exact < 100]
    assert all(r.traders == r.exact for r in small)
    close = [r for r in rows if abs(r.traders - r.exact) <= 0.05 * r.exact]
    assert len(close) >= 0.95 * len(rows)


def test_newest_tokens_is_the_top_of_the_lifecycle(spark, sf001):
    top = jobs.newest_tokens(spark, sf001).orderBy("rank").collect()
    life = [r for r in jobs.token_lifecycle(spark, sf001).collect() if r.created_ts is not None]
    # newest first, ties by smaller mint
    life.sort(key=lambda r: r.mint)
    life.sort(key=lambda r: r.created_ts, reverse=True)
    assert [(r.rank, r.mint) for r in top] == [(i + 1, r.mint) for i, r in enumerate(life[:10])]


def test_slot_gaps_across_buckets(spark):
    # made-up slots spanning several range buckets, with repeats
    slots = [5, 5, 6, 9, 70_000, 70_001, 200_000, 200_003, 10]
    df = spark.createDataFrame([(s,) for s in slots], "slot bigint")
    got = sorted(tuple(int(x) for x in r) for r in an.slot_gaps(df, bucket_size=1 << 16).collect())
    s = sorted(set(slots))
    want = sorted((a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1)
    assert got == want


def test_dedupe_within_horizon_keeps_after_an_hour(spark):
    # made-up deliveries of two signatures, times in seconds
    rows = [(1, "a", 0), (2, "a", 1800), (3, "a", 3600), (4, "a", 3601), (5, "a", 7000), (6, "b", 100)]
    df = spark.createDataFrame(rows, "msg_id bigint, signature string, t long").select(
        "msg_id", "signature", F.timestamp_seconds("t").alias("ingest_ts")
    )
    kept = sorted(r.msg_id for r in an.dedupe_within_horizon(df, 3600).collect())
    assert kept == [1, 4, 6]
