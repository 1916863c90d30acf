"""Positions, holders, reserve history, cohorts, catalogues and the client feed against plain Python over their inputs."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dexlake.operators import catalogues
from dexlake.operators import markets as mk
from dexlake.operators import transactions as tx
from dexlake.plans import queries as jobs
from dexlake.programs import Programs
from dexlake.sources.tables import read_table
from dexlake.trade_table import TradeTable
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request) -> str:
    return data_dir(request.param)


def test_trader_positions(spark, root):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0, []])
    trades = [(r.signer, r) for r in jobs.ingest_raw_trades(spark, root).collect()]
    trades += [(r.user, r) for r in jobs.decode_swap_trades(spark, root).collect()]
    for trader, r in trades:
        w, side = want[trader, r.mint], 0 if r.is_buy else 1
        w[side] += 1
        w[2 + side] += int(r.token_amount)
        w[4 + side] += int(r.sol_amount)
        w[6].append(r.ts)
    got = {(r.trader, r.mint): tuple(r)[2:] for r in jobs.trader_positions(spark, root).collect()}
    assert got == {k: (*w[:6], min(w[6]), max(w[6])) for k, w in want.items()}


def test_token_holders(spark, root):
    latest = jobs.latest_account_state(spark, root).select("pubkey", "write_version")
    accounts = jobs.token_account_balances(spark, root).join(latest, ["pubkey", "write_version"]).collect()
    balances = defaultdict(lambda: defaultdict(int))
    for r in accounts:
        balances[r.mint][r.holder] += int(r.amount)
    want = {}
    for mint, held in balances.items():
        top = sorted((b for b in held.values() if b > 0), reverse=True)
        if top:
            want[mint] = (len(top), sum(top), top[0], pytest.approx(sum(top[:10]) / sum(top)))
    got = {r.mint: tuple(r)[1:] for r in jobs.token_holders(spark, root).collect()}
    assert got == want


def periods(states: dict) -> set:
    """(account, from, to, state) of successive slots with one state; ``states`` maps (account, slot) to a state."""
    runs = []
    for (account, slot), state in sorted(states.items(), key=lambda x: x[0]):
        if not runs or runs[-1][0] != account or runs[-1][3] != state:
            if runs and runs[-1][0] == account:
                runs[-1][2] = slot
            runs.append([account, slot, None, state])
    return set(map(tuple, runs))


def test_market_state_history(spark, root):
    newest = {}
    for r in jobs.decode_curve_snapshots(spark, root).collect():
        state = ("curve", r.virtual_token_reserves, r.virtual_sol_reserves, r.real_token_reserves, r.real_sol_reserves)
        newest[r.pubkey, r.slot] = max(newest.get((r.pubkey, r.slot), (-1,)), (r.write_version, state))
    for r in jobs.decode_pool_snapshots(spark, root).collect():
        state = ("pool", r.token_a_reserves, r.token_b_reserves, None, None)
        newest[r.pubkey, r.slot] = max(newest.get((r.pubkey, r.slot), (-1,)), (r.write_version, state))
    got = [(*r[:3], tuple(r[3:])) for r in jobs.market_state_history(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == periods({k: v[1] for k, v in newest.items()})


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_periods_do_not_depend_on_the_span(spark, span):
    # made-up states: runs that cross spans, a state that returns, spans without a change
    letters = {"a": "xxxxxxxyyxxxxzzzzzzzzz", "b": "x", "c": "xyxyxyxy"}
    states = {(k, 2 * i): s for k, v in letters.items() for i, s in enumerate(v)}
    df = spark.createDataFrame([(k, slot, (s,)) for (k, slot), s in states.items()], "pubkey string, slot long, state struct<s:string>")
    assert {tuple(r) for r in mk.state_periods(df, span).collect()} == periods(states)


def test_launch_cohorts(spark, root):
    days = defaultdict(list)
    life = jobs.token_lifecycle(spark, root).select("*", F.unix_seconds("created_ts").alias("c"), F.unix_seconds("migrated_ts").alias("m"))
    for r in life.where("c is not null").collect():
        days[r.c // 86400].append(None if r.m is None else r.m - r.c)
    want = set()
    for day, waits in days.items():
        done = [w for w in waits if w is not None]
        want.add((day, len(waits), len(done), float(statistics.median(done)) if done else None))
    got = jobs.launch_cohorts(spark, root).withColumn("created_date", F.unix_date("created_date"))
    assert {tuple(r) for r in got.collect()} == want


def test_launch_cohorts_takes_the_mean_of_two_middle_waits(spark):
    # made-up launches, times in seconds
    rows = [("a", 0, 10), ("b", 5, 8), ("c", 7, None), ("d", None, 9), ("e", 86400, None)]
    life = spark.createDataFrame(rows, "mint string, c long, m long").select(
        "mint", F.timestamp_seconds("c").alias("created_ts"), F.timestamp_seconds("m").alias("migrated_ts")
    )
    assert sorted(tuple(r)[1:] for r in mk.launch_cohorts(life).collect()) == [(1, 0, None), (3, 2, 6.5)]


def test_refreshed_catalogues_are_stable(spark, root):
    created, migrated = jobs.decode_token_created(spark, root), jobs.decode_migrations(spark, root)
    tokens, pools = jobs.refresh_token_catalog(spark, root), jobs.refresh_pool_catalog(spark, root)
    moved = {r.mint for r in migrated.collect()}
    old = {r.mint: r for r in read_table(spark, root, "token_catalog").collect()}
    new = {r.mint: r for r in tokens.collect()}
    assert set(new) == set(old) | {r.mint for r in created.collect()}
    for mint, r in new.items():
        was = old[mint].status if mint in old else "Created"
        assert r.status == ("Migrated" if mint in moved else was)
        if mint in old:
            assert tuple(r)[:8] + (r.created_at,) == tuple(old[mint])[:8] + (old[mint].created_at,)
    assert {r.pool for r in pools.collect()} == {r.pool for r in read_table(spark, root, "pool_catalog").collect()} | {
        r.pool for r in migrated.collect()
    }
    assert catalogues.refreshed_tokens(tokens, created, migrated).exceptAll(tokens).isEmpty()
    assert catalogues.refreshed_pools(pools, migrated).exceptAll(pools).isEmpty()


def test_trades_ingested_in_parts_equal_one_run(spark, root, tmp_path):
    raw, programs = read_table(spark, root, "raw_tx"), Programs.of(spark)
    middle = raw.agg(F.percentile_approx(F.unix_micros("received_ts"), 0.5)).first()[0]
    early = F.unix_micros("received_ts") <= middle
    path = str(tmp_path / "trades")
    for part in (raw.where(early), raw.where(~early), raw):
        TradeTable(spark, path).ingest(tx.canonical_trades_with_reason(part, programs))
    stored, whole = TradeTable(spark, path).read().drop("yyyymm"), jobs.ingest_raw_trades(spark, root)
    assert stored.count() == whole.count()
    assert stored.exceptAll(whole).isEmpty()
    assert jobs.ingest_trade_table(spark, root).drop("yyyymm").exceptAll(whole).isEmpty()


def test_client_price_feed(spark, root):
    tokens, pools = read_table(spark, root, "token_catalog").collect(), read_table(spark, root, "pool_catalog").collect()
    names = defaultdict(set)
    for r in tokens:
        names[r.mint] |= {r.mint, r.bonding_curve}
    for r in pools:
        names[r.mint] |= {r.mint, r.pool, r.pool_state}
    from dexlake.streaming import feeds

    asked = feeds.price_subscriptions(read_table(spark, root, "lookup_requests")).collect()
    addresses = feeds.token_addresses(read_table(spark, root, "token_catalog"), read_table(spark, root, "pool_catalog"))
    updates = feeds.priced_updates(read_table(spark, root, "bus_messages"), read_table(spark, root, "token_catalog"), addresses)
    want = set()
    for u in updates.where("price is not null").collect():
        clients = {a.channel for a in asked if a.mint in names[u.mint] and a.received_ts <= u.ingest_ts}
        if clients:
            want.add((u.msg_id, u.mint, "ws:" + u.mint, u.price, len(clients), u.ts))
    got = [tuple(r) for r in jobs.client_price_feed(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
