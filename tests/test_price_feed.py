"""Subscriptions paired with the updates of their mint, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from dexlake.streaming import feeds


def test_pairs_of_a_popular_mint_are_spread(spark, monkeypatch):
    monkeypatch.setattr(feeds, "BLOCK", 10)
    # Mint a is popular, b has one pair, and c and d have no partner.
    subs = [("a", i) for i in range(60)] + [("b", 60), ("c", 61), (None, 62), ("a", 5)]
    updates = [("a", i) for i in range(90)] + [("b", 90), ("d", 91), (None, 92)]
    # Small partitions would else be merged into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = feeds.paired_by_mint(
            spark.createDataFrame(subs, "mint string, req_offset long"), spark.createDataFrame(updates, "mint string, msg_id long")
        ).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.mint, r.req_offset, r.msg_id) for r in pairs) == sorted((m, s, u) for m, s in subs for n, u in updates if m and m == n)
    tasks = [r.task for r in pairs]
    assert max(map(tasks.count, set(tasks))) < len(pairs) / 2
