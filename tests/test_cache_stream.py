"""The token cache as a stream against a plain replay of its requests, also across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dexlake.operators import resolve as rs
from dexlake.plans import queries as jobs
from dexlake.streaming import cache
from tests.compare import diff, norm, spark_rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SECONDS = rs.KEY_TTL_SECONDS
# A token's addresses, made up: text of 32 to 44 letters.
MINT, CURVE, POOL, OTHER = (c * 40 for c in "MCPA")


def replay(requests: list[tuple], addresses: dict[str, dict]) -> list[tuple]:
    """Answers of a plain dictionary; requests are (offset, identifier, time)."""
    written, out = {}, []
    for offset, identifier, at in sorted(requests, key=lambda r: (r[2], r[0])):
        living = [(k, *written[k, identifier]) for k in rs.KEY_KINDS if (k, identifier) in written and at < written[k, identifier][1] + dt.timedelta(seconds=SECONDS)]
        kind, mint, when = living[0] if living else (None, None, None)
        out.append((offset, identifier, "hit" if living else "miss", kind, mint, (at - when) // dt.timedelta(seconds=1) if living else None))
        record = addresses.get(identifier, {})
        written |= {(k, v): (record["mint"], at) for k, v in record.items() if v}
    return sorted((tuple(map(norm, row)) for row in out), key=repr)


@pytest.fixture(scope="module")
def addresses(spark):
    record = (MINT, CURVE, None, "")
    rows = [(MINT, *record), (CURVE, *record), (OTHER, OTHER, None, POOL, None)]
    return spark.createDataFrame(rows, "address string, mint string, bonding_curve string, pool string, pool_state string")


def test_replay_over_restarts(spark, addresses, scratch_dir):
    known = {r["address"]: {k: r[k] for k in rs.KEY_KINDS} for r in addresses.collect()}
    moments = [
        (0, MINT), (0, MINT), (5, CURVE), (9, POOL), (9, OTHER), (10, POOL), (11, "unknown"), (SECONDS - 1, CURVE), (SECONDS + 4, f" {MINT} "),
        (2 * SECONDS + 4, MINT), (2 * SECONDS + 5, POOL), (3 * SECONDS, MINT), (4 * SECONDS + 4, CURVE), (9 * SECONDS, OTHER),
    ]
    requests = [(i, name, START + dt.timedelta(seconds=s)) for i, (s, name) in enumerate(moments)]
    rows = [(i, f'["{name}","c"]', at) for i, name, at in requests] + [(99, "{}", START)]
    df = spark.createDataFrame(rows, "req_offset long, payload string, received_ts timestamp")
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("source", "out", "checkpoint"))
    for name, part in {"a": "req_offset < 7 or req_offset = 99", "b": "req_offset between 7 and 10", "c": "req_offset between 11 and 98"}.items():
        df.where(part).coalesce(1).write.parquet(f"{source}/{name}")
        query = cache.start_cache_stream(spark, f"{source}/*", addresses, out, checkpoint)
        query.awaitTermination(300)
        assert query.exception() is None
    got = spark_rows(spark.read.parquet(out))
    want = replay([(i, name.strip(), at) for i, name, at in requests], known)
    assert got == want
    # Only the keys written last are still in the stream's state.
    state = spark.read.format("statestore").option("stateVarName", "written").load(checkpoint)
    assert {(r["k"], r["kind"]) for r in state.selectExpr("key.key k", "user_map_key.kind kind").collect()} == {(OTHER, "mint"), (POOL, "pool")}


def test_job_over_tables(spark, sf001):
    parsed = rs.parse_requests(jobs._t(spark, sf001, "lookup_requests")).where("well_formed")
    resolved = jobs.resolve_lookup_stream(spark, sf001, with_record=True)
    rows = resolved.where("identifier is not null").select("req_offset", "identifier", "received_ts", "record").collect()
    assert len(rows) == parsed.count()
    known = {r["identifier"]: dict(zip(rs.KEY_KINDS, (r["record"][c] for c in ("mint", "bondingCurve", "pool", "poolState")), strict=True)) for r in rows if r["record"]}
    want = replay([(r["req_offset"], r["identifier"], r["received_ts"].replace(tzinfo=dt.timezone.utc)) for r in rows], known)
    got = spark_rows(jobs.answer_from_cache(spark, sf001))
    assert got == want, diff(got, want)
    assert any(r[2] == "hit" for r in got)


def test_living_keys_are_those_of_the_expiry_job(spark, sf001, scratch_dir):
    """The state left at the end holds the keys that ``expire_token_keys`` finds alive."""
    addresses = jobs._resolved_addresses(spark, sf001, jobs.Programs.of(spark))
    requests = jobs._t(spark, sf001, "lookup_requests")
    # A malformed request an hour later moves the clock past the lateness that the stream allows.
    last = requests.agg(F.max("received_ts")).first()[0]
    later = spark.createDataFrame([(10**9, "{}")], "req_offset long, payload string").withColumn("received_ts", F.lit(last) + F.expr("interval 10 minutes"))
    requests.unionByName(later).coalesce(1).write.parquet(f"{scratch_dir}/source/a")
    cache.start_cache_stream(spark, f"{scratch_dir}/source/*", addresses, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination(300)
    state = spark.read.format("statestore").option("stateVarName", "written").load(f"{scratch_dir}/ckpt")
    left = state.select(F.concat(F.lit("tokens:by_"), F.col("user_map_key.kind"), F.lit(":"), F.col("key.key")))
    alive = jobs.expire_token_keys(spark, sf001).where("namespace = 'tokens'").select("key")
    assert spark_rows(left) == spark_rows(alive)
