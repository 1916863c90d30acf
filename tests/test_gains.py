"""Gains, quotes, rebuilt state and copycats against plain Python over the same inputs."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict, deque
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dexlake.functions.text import simple_lower
from dexlake.operators import analytics as an
from dexlake.operators import copycats, gains
from dexlake.operators import envelopes as env
from dexlake.plans import queries as jobs
from dexlake.sources.tables import read_table
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request) -> str:
    return data_dir(request.param)


def used_up(trades: list[tuple]) -> dict:
    """Gains of (trader, mint, order, is_buy, tokens, sol) rows, with a queue of purchases."""
    queues, out = defaultdict(deque), {}
    for trader, mint, _, is_buy, tokens, sol in sorted(trades, key=lambda t: t[2]):
        if tokens == 0:
            continue
        queue, total = queues[trader, mint], out.setdefault((trader, mint), [0] * 4)
        each = Fraction(sol, tokens)
        if is_buy:
            queue.append([tokens, each])
            continue
        left = tokens
        while left and queue:
            part = min(left, queue[0][0])
            total[0] += part
            total[1] += part * queue[0][1]
            total[2] += part * each
            left, queue[0][0] = left - part, queue[0][0] - part
            if not queue[0][0]:
                queue.popleft()
        total[3] += left
    return {k: (*v, sum(n for n, _ in queues[k]), sum(n * each for n, each in queues[k])) for k, v in out.items()}


def assert_gains(df, trades: list[tuple]) -> None:
    got = {(r.trader, r.mint): tuple(map(float, tuple(r)[2:])) for r in df.collect()}
    want = used_up(trades)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(map(float, values)), rel=1e-9, abs=1e-3), key


def test_gains_of_tables(spark, root):
    trades = [(r.signer, r.mint, (r.ts, r.signature, 0), r.is_buy, int(r.token_amount), int(r.sol_amount)) for r in jobs.ingest_raw_trades(spark, root).collect()]
    trades += [(r.user, r.mint, (r.ts, r.signature, 1), r.is_buy, int(r.token_amount), int(r.sol_amount)) for r in jobs.decode_swap_trades(spark, root).collect()]
    assert_gains(jobs.trader_gains(spark, root), trades)


def test_gains_over_many_days(spark):
    """Made-up trades of few traders over days, with ties in time, empty trades and sales of more than was bought."""
    draw = random.Random(5)
    rows = [
        (draw.choice("ab"), draw.choice("xy"), START + dt.timedelta(hours=7 * draw.randrange(60)), f"s{i}", draw.randrange(2), draw.random() < 0.5, draw.randrange(9), draw.randrange(1000))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "trader string, mint string, ts timestamp, signature string, venue int, is_buy boolean, token_amount long, sol_amount long")
    assert_gains(gains.trader_gains(df), [(t, m, (ts, s, v), b, n, sol) for t, m, ts, s, v, b, n, sol in rows])


def test_trade_vs_quote(spark, root):
    msgs = read_table(spark, root, "bus_messages")
    quotes = defaultdict(list)
    for q in env.events_of(msgs, "PF_PRICE_UPDATED").collect():
        if q.virtual_sol_reserves > 0 and q.virtual_token_reserves > 0:
            quotes[q.bonding_curve].append((q.ts, q.ingest_ts, q.msg_id, float(q.virtual_sol_reserves) / float(q.virtual_token_reserves)))
    want = {}
    for t in an.first_arrivals(env.trade_events(msgs)).collect():
        last = max((q for q in quotes[t.bonding_curve] if q[0] <= t.ts), default=None)
        paid = float(t.sol_amount) / float(t.token_amount) / last[3] if last and t.token_amount else None
        want[t.signature] = (t.bonding_curve, last and last[2], last and (t.ts - last[0]) // dt.timedelta(seconds=1), paid and pytest.approx(paid))
    got = {r.signature: tuple(r)[1:] for r in jobs.trade_vs_quote(spark, root).collect()}
    assert got == want
    assert any(w[1] for w in want.values())


def test_rebuilt_state(spark, root):
    from dexlake.operators import pricing as pr

    trades = jobs.ingest_raw_trades(spark, root)
    middle = trades.agg(F.percentile_approx("ts", 0.5)).first()[0]
    rows = [r for r in pr.with_trade_pricing(trades).collect() if not r.rejects]
    for at in (None, middle):
        want = {}
        for r in sorted((r for r in rows if at is None or r.ts <= at), key=lambda r: (r.ts, r.signature)):
            first = want[r.mint][-2] if r.mint in want else r.ts
            reserves = [r.virtual_sol_reserves, r.virtual_token_reserves, r.real_sol_reserves, r.real_token_reserves]
            want[r.mint] = (r.bonding_curve, r.signature, r.price, r.progress_bps, r.is_migrated, *map(int, reserves), first, r.ts)
        got = {r.mint: tuple(r)[1:] for r in jobs.rebuild_market_state(spark, root, at=at).collect()}
        assert got == want


def alike(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def assert_copycats(tokens) -> int:
    lowered = tokens.select("mint", "created_at", simple_lower(F.col("name")).alias("name")).where("name is not null").collect()
    forms = sorted((r.created_at, r.mint, "".join(unicodedata.normalize("NFKC", r.name).lower().split())) for r in lowered)
    want = set()
    for i, (_, mint, form) in enumerate(forms):
        first = next((t for t in forms[:i] if form and alike(t[2], form)), None)
        if first:
            want.add((mint, first[1], first[2] == form))
    assert {tuple(r) for r in copycats.copycat_tokens(tokens).collect()} == want
    return len(want)


def test_copycats_of_tables(spark, root):
    assert_copycats(read_table(spark, root, "token_catalog"))


def test_copycats_of_close_names(spark):
    """Made-up names of few letters, so that many are one or two edits apart."""
    draw = random.Random(3)
    names = ["".join(draw.choice("ab") for _ in range(draw.randrange(8))) for _ in range(150)]
    names += ["Café Coin", "cafécoin", "CAFE COIN", "Ｃafecoin", "  ", None, "moon\U0001f680\U0001f680", "moon\U0001f680\U0001f680\U0001f680"]
    rows = [(f"m{i:03}", name, START + dt.timedelta(minutes=draw.randrange(99))) for i, name in enumerate(names)]
    assert assert_copycats(spark.createDataFrame(rows, "mint string, name string, created_at timestamp")) > 50
