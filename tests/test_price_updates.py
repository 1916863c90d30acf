"""Published price updates against a plain replay of the subscription messages, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from dexlake.operators import envelopes as env
from dexlake.operators import price_updates as pu
from dexlake.plans import queries as jobs
from dexlake.sources.tables import SCHEMAS
from dexlake.streaming.prices import start_price_stream
from tests.compare import spark_rows
from tests.conftest import TEST_PROGRAMS

PLATFORMS = {TEST_PROGRAMS.curve: (40, [8, 16, 24, 32]), TEST_PROGRAMS.swap: (24, [8, 16]), TEST_PROGRAMS.launchlab: (53, [37, 45])}


def tracked(value: str) -> dict | None:
    """The set that a message holds, None if it isn't valid."""
    try:
        accounts = json.loads(value)["tracked_accounts"]
        return accounts if all(isinstance(v, str) for v in accounts.values()) else None
    except (ValueError, KeyError, TypeError, AttributeError):
        return None


def plain(snapshots: list, msgs: list) -> dict:
    """Reserves and set of each update, by account and version."""
    sets = [(m["ingest_ts"], m["sub_offset"], own) for m in msgs if (own := tracked(m["value"])) is not None]
    out = {}
    for s in snapshots:
        least, places = PLATFORMS.get(s["owner"], (None, None))
        offset, own = max(((o, t) for at, o, t in sets if at <= s["ingest_ts"]), key=lambda x: x[0], default=(None, {}))
        if least and len(s["data"]) >= least and s["pubkey"] in own:
            reserves = [struct.unpack_from("<Q", s["data"], at)[0] for at in places]
            out[s["pubkey"], s["write_version"]] = (*reserves, *[None] * (4 - len(reserves)), offset)
    return out


def found(df) -> dict:
    return {(r["pubkey"], r["write_version"]): (*[None if r[f"reserve_{i}"] is None else int(r[f"reserve_{i}"]) for i in range(1, 5)], r["sub_offset"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_over_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    snapshots, msgs = (jobs._t(spark, root, t).collect() for t in ("account_snapshots", "subscription_msgs"))
    assert found(jobs.replay_price_updates(spark, root)) == plain(snapshots, msgs)


def made_up(spark):
    """Two accounts, made up, and sets that arrive between their snapshots, one of them out of order."""
    start = dt.datetime(2026, 3, 1, 12, 0, 0)
    at = lambda s: start + dt.timedelta(seconds=s)
    data = lambda n: bytearray(struct.pack("<8x4Q", n, n + 1, n + 2, 2**64 - 1) + bytes(60))
    rows = [(key, TEST_PROGRAMS.curve, data(i), 1, i, i, at(i)) for i in range(0, 400, 7) for key in ("A", "B")]
    rows += [("C", TEST_PROGRAMS.launchlab, data(i), 1, i, i, at(i)) for i in range(0, 400, 50)]
    rows += [("P", TEST_PROGRAMS.swap, data(3), 1, 3, 3, at(300)), *rows[-3:]]
    sets = [(1, "A", 14), (2, "B", 20), (4, "AC", 21), (3, "B", 22), (5, "", 182), (6, "ABCP", 280)]
    msgs = [(o, json.dumps({"tracked_accounts": dict.fromkeys(keys, "PumpFun")}), at(s)) for o, keys, s in sets] + [(9, "{", at(100)), (8, "[1]", at(290))]
    return (
        spark.createDataFrame(rows, SCHEMAS["account_snapshots"]), spark.createDataFrame(msgs, SCHEMAS["subscription_msgs"]),
    )


def test_sets_between_snapshots(spark):
    snapshots, msgs = made_up(spark)
    got = found(pu.replayed_updates(snapshots, msgs, TEST_PROGRAMS))
    assert got == plain(snapshots.collect(), msgs.collect())
    assert ("A", 14) in got and ("A", 189) not in got and ("B", 21) not in got and ("P", 3) in got
    assert pu.replayed_updates(snapshots, msgs.limit(0), TEST_PROGRAMS).count() == 0


def test_stream_publishes_valid_messages_once(spark, scratch_dir):
    snapshots, msgs = made_up(spark)
    source, subscriptions, out = (f"{scratch_dir}/{name}" for name in ("source", "subscriptions", "out"))
    msgs.limit(0).write.parquet(f"{subscriptions}/a")
    start = snapshots.agg(F.min("ingest_ts")).first()[0]
    borders = [start + dt.timedelta(seconds=s) for s in (-1, 100, 285, 400)]
    for i, (after, until) in enumerate(zip(borders, borders[1:], strict=False)):
        msgs.where((F.col("ingest_ts") > after) & (F.col("ingest_ts") <= until)).write.mode("append").parquet(f"{subscriptions}/a")
        part = snapshots.where((F.col("ingest_ts") > after) & (F.col("ingest_ts") <= until))
        part.unionByName(snapshots.where(F.col("ingest_ts") == after)).coalesce(1).write.parquet(f"{source}/{i}")
        query = start_price_stream(spark, f"{source}/*", f"{subscriptions}/a", out, TEST_PROGRAMS, f"{scratch_dir}/checkpoint")
        query.awaitTermination(300)
        assert query.exception() is None
    published = spark.read.parquet(out)
    want = pu.replayed_updates(snapshots, msgs, TEST_PROGRAMS)
    assert spark_rows(published.select("key", "write_version", "topic")) == spark_rows(want.select("pubkey", "write_version", "topic"))
    messages = published.select(
        F.monotonically_increasing_id().alias("msg_id"), "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.col("key").alias("msg_key"), "value", F.col("ts").alias("ingest_ts"),
    )
    parsed = env.parse_messages(messages)
    assert parsed.where("reason is not null").count() == 0 and parsed.count() == want.count()
