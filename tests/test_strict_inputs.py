"""Malformed inputs, made up for the tests, that a lenient parser would let through."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dexlake.functions.binary import strict_base64_decode
from dexlake.functions.text import parse_u64, simple_lower, strict_json
from dexlake.operators import accounts, resolve
from dexlake.operators.transactions import TRADE_FIELD_ORDER, first_missing_field

NOW = dt.datetime(2026, 3, 1)


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


@pytest.mark.parametrize(
    ("text", "value"),
    [("123", 123), ("+7", 7), ("0018", 18), (str(2**64 - 1), 2**64 - 1), (str(2**63), 2**63)]
    + [(bad, None) for bad in ("123\n", " 1", "-5", "12x", "", "+", str(2**64))],
)
def test_unsigned_integers(spark, text, value):
    found = one(spark, text, parse_u64)
    assert (None if found is None else int(found)) == value


@pytest.mark.parametrize(("text", "value"), [("AAAA", b"\0\0\0"), ("AAAA\n", None), ("AAA", None), ("AA==", b"\0")])
def test_base64(spark, text, value):
    found = one(spark, text, strict_base64_decode)
    assert (None if found is None else bytes(found)) == value


@pytest.mark.parametrize(
    ("text", "whole"), [('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} junk', False), ('{"a":1}} x', False), ('{"a":1', False), ("", False), (None, False)]
)
def test_json_ends_with_its_value(spark, text, whole):
    df = spark.createDataFrame([(text,)], "x string").select(strict_json("x").isNotNull())
    assert df.first()[0] is whole


def test_case_is_ignored_character_by_character(spark):
    assert one(spark, "ΣΑΣ", simple_lower) == one(spark, "σασ", simple_lower)


def test_requests_with_text_behind_the_array_are_malformed(spark):
    rows = [(1, '["x","y"]', NOW), (2, '["x","y"] junk', NOW), (3, '["x"]', NOW), (4, '{"a":"x"}', NOW)]
    df = resolve.parse_requests(spark.createDataFrame(rows, "req_offset long, payload string, received_ts timestamp"))
    assert {r["req_offset"]: r["well_formed"] for r in df.collect()} == {1: True, 2: False, 3: False, 4: False}


def test_tracked_set_is_the_last_valid_message(spark):
    rows = [(1, '{"tracked_accounts":{"a":"PumpFun"}}', NOW), (2, '{"tracked_accounts":{"b":"PumpFun"}} junk', NOW)]
    df = accounts.current_tracked_set(spark.createDataFrame(rows, "sub_offset long, value string, ingest_ts timestamp"))
    assert [r["address"] for r in df.collect()] == ["a"]


def test_padding_is_removed_only_at_the_very_end(spark):
    rows = [("m", "metaplex", "ab\0\0", "a\0b", "u\0\0\n")]
    df = accounts.clean_onchain_metadata(spark.createDataFrame(rows, "mint string, standard string, name string, symbol string, uri string"))
    assert tuple(df.first())[2:] == ("ab", "a\0b", "u\0\0\n")


def test_first_missing_trade_field(spark):
    raw = {"signature_raw": b"s" * 64, "blockhash_raw": b"b" * 32, "signer_raw": b"k", "creator_raw": b"c" * 32, "fee_recipient_raw": b"f" * 32}
    keys = {"signature", "blockhash", "signer", "fee_payer", "user", "creator", "fee_recipient"}
    row = raw | {c: "1" for c in TRADE_FIELD_ORDER if c not in keys}
    schema = ", ".join(f"{c} {'binary' if c in raw else 'string'}" for c in row)

    def reason(**changed):
        return spark.createDataFrame([tuple((row | changed).values())], schema).select(first_missing_field()).first()[0]

    assert reason() is None
    assert reason(creator_raw=b"short") == "creator"
    assert reason(mint=None, sol_amount=None) == "mint"
    assert reason(bonding_curve=None) == "bonding_curve"
