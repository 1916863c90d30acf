"""Answers to lookup requests over a few markets made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from dexlake.operators import resolve
from dexlake.operators.accounts import DOC_FIELDS

NOW = dt.datetime(2026, 3, 1)
# Addresses of 32 bytes, all zero but the last.
MINT, CURVE, POOL, OTHER_MINT, OTHER_POOL, SIDE_POOL, UNKNOWN = ("1" * 31 + c for c in "2345678")
MARKET = "mint string, platform string, bondingCurve string, pool string, poolState string, price long, decimal int"


def test_first_success_answers_a_request(spark):
    curves = spark.createDataFrame([(MINT, "PumpFun", CURVE, POOL, None, 10, 6)], MARKET)
    pools = [(MINT, POOL, 20), (OTHER_MINT, SIDE_POOL, 30), (OTHER_MINT, OTHER_POOL, 40)]
    pools = spark.createDataFrame([(mint, "PumpSwap", None, pool, None, price, 6) for mint, pool, price in pools], MARKET)
    addresses = [(MINT, CURVE, POOL, None), (OTHER_MINT, None, OTHER_POOL, None)]
    addresses = spark.createDataFrame(addresses, "mint string, bonding_curve string, pool string, pool_state string")
    meta = spark.createDataFrame([(MINT, "Coin", "C", "u")], "mint string, name string, symbol string, uri string")
    docs = spark.createDataFrame([("u", *DOC_FIELDS)], ["uri", *DOC_FIELDS])
    asked = [CURVE, POOL, MINT, OTHER_MINT, SIDE_POOL, UNKNOWN, f" {MINT} "]
    payloads = [json.dumps([identifier, "channel"]) for identifier in asked] + ["[1]", None]
    requests = spark.createDataFrame([(i, p, NOW) for i, p in enumerate(payloads)], "req_offset long, payload string, received_ts timestamp")

    found = {r["req_offset"]: r for r in resolve.resolve_requests(requests, curves, pools, addresses, meta, docs).collect()}
    assert len(found) == len(payloads)
    assert [found[i]["status"] for i in range(9)] == ["ok"] * 5 + ["unresolved", "ok", "malformed", "malformed"]
    assert [found[i]["record"]["price"] for i in range(5)] == [10, 20, 10, 40, 30]
    reply = json.loads(found[0]["reply"])
    assert list(reply) == resolve.RESOLVED_FIELDS
    assert (reply["name"], reply["description"], reply["poolState"]) == ("Coin", "description", None)
    assert json.loads(found[3]["reply"])["name"] == ""
