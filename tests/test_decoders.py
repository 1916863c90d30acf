"""Decoders against transactions and accounts that are built here, field by field, from chosen values."""

from __future__ import annotations

import base64
import datetime as dt
import struct

import pytest

from dexlake.functions.binary import b58decode_text, b58encode_bytes
from dexlake.operators import accounts as acc
from dexlake.operators import transactions as tx
from dexlake.sources.tables import SCHEMAS
from tests.conftest import TEST_PROGRAMS as P

ARRIVAL = dt.datetime(2026, 3, 2, 10, 0, 5)
EVENT = 1_772_445_600  # 2026-03-02 10:00:00 UTC
MOMENT = dt.datetime(2026, 3, 2, 10)


def key(n: int) -> bytes:
    return bytes([n]) * 32


def text(n: int) -> str:
    return b58encode_bytes(key(n))


def laid_out(size: int, **at) -> bytes:
    """``size`` bytes, zero but for values at offsets: ``u40=5`` is a u64, ``i89=-5`` signed, ``b56=1`` a byte, ``k8=3`` a key."""
    data = bytearray(size)
    for name, value in at.items():
        offset = int(name[1:])
        part = {"u": lambda v: struct.pack("<Q", v), "i": lambda v: struct.pack("<q", v), "b": lambda v: bytes([v]), "k": key}[name[0]](value)
        data[offset : offset + len(part)] = part
    return bytes(data)


PAYLOAD = laid_out(
    258, k8=20, u40=1, u48=2, b56=1, k57=21, i89=EVENT, u97=30_000_000_001, u105=2**64 - 1, u113=5, u121=6, k129=22, u161=95, u169=7,
    k177=23, u209=30, u217=8, b225=1, u226=9, u234=10, u242=11, i250=-12,
)
FEES = {
    "trade_size_lamports": 1000, "fee_lamports": 9, "fee_basis_points": 95, "creator_fee_lamports": 3, "creator_fee_basis_points": 30,
    "market_cap_lamports": 2**64 - 1,
}
TRADE_LOGS = [
    "Program log: Instruction: BuyExactSolIn",
    *[f"Program log: Pump Fees Program: get_fees {k}={v}" for k, v in FEES.items()],
    "Program log: Pump Fees Program: get_fees is_pump_pool=false",
    "Program data: " + base64.b64encode(PAYLOAD).decode(),
]


def balance(amount: str, owner: str) -> tuple:
    return (1, "mint", owner, amount, 6)


def transaction(program: str | None = P.curve, signature: int = 1, offset: int = 0, **changes) -> tuple:
    """A buy on the curve of 500 lamports net of the fee, and 77 tokens."""
    row = dict(
        signature=bytes([signature]) * 64, slot=400, block_time=EVENT, is_vote=False, is_failed=False, recent_blockhash=key(2),
        account_keys=[key(10), key(11), key(12), key(13), b58decode_text(program) if program else key(14)], instructions=[(4, b"\1")], fee=50,
        pre_balances=[10_000, 1], post_balances=[9_450, 2],
        pre_token_balances=[balance("5", "x")], post_token_balances=[balance("9", "less"), balance("n/a", "none"), balance("10", "most"), balance("10", "last")],
        inner_instructions=[(0, [(4, b"\3" + struct.pack("<Q", 5)), (4, b"\x0c" + struct.pack("<Q", 77))]), (1, [(4, b"\x0c" + struct.pack("<Q", 88))])],
        log_messages=TRADE_LOGS, topic_partition=0, topic_offset=offset, received_ts=ARRIVAL,
    ) | changes
    return tuple(row[f.name] for f in SCHEMAS["raw_tx"])


@pytest.fixture
def raw(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["raw_tx"])


def test_curve_trade(raw):
    (got,) = tx.canonical_trades(raw(transaction()), P).collect()
    assert got.asDict() == {
        "signature": b58encode_bytes(b"\1" * 64), "slot": 400, "blockhash": text(2), "signer": text(10), "fee_payer": text(10),
        "user": "last", "creator": text(23), "fee_recipient": text(22), "mint": "mint", "bonding_curve": "last",
        "is_pump_pool": False, "ix_name": "buy_exact_sol_in", "is_buy": True, "sol_amount": 500, "token_amount": 77,
        "transaction_fee": 50, **FEES, "decimals": 6, "virtual_sol_reserves": 30_000_000_001, "virtual_token_reserves": 2**64 - 1,
        "real_sol_reserves": 5, "real_token_reserves": 6, "track_volume": True, "total_unclaimed_tokens": 9, "total_claimed_tokens": 10,
        "current_sol_volume": 11, "last_update_timestamp": -12, "ts": ARRIVAL,
    }


@pytest.mark.parametrize(
    "changes, reason",
    [
        (dict(pre_token_balances=[]), "mint"),
        (dict(post_token_balances=[]), "bonding_curve"),
        (dict(pre_balances=[]), "sol_amount"),
        (dict(inner_instructions=[]), "token_amount"),
        (dict(recent_blockhash=b"short"), "blockhash"),
        (dict(log_messages=TRADE_LOGS[:-1]), "creator"),
        (dict(log_messages=[line.replace("=false", "=maybe") for line in TRADE_LOGS]), "is_pump_pool"),
        (dict(log_messages=[line.replace("fee_lamports=9", "fee_lamports=-5") for line in TRADE_LOGS]), "fee_lamports"),
        (dict(log_messages=[line.replace(f"={2**64 - 1}", f"={2**64}") for line in TRADE_LOGS]), "market_cap_lamports"),
        (dict(log_messages=[*TRADE_LOGS[:-1], "Program data: " + base64.b64encode(PAYLOAD[:200]).decode()]), "creator"),
    ],
)
def test_first_missing_field(raw, changes, reason):
    (got,) = tx.trade_rejects(raw(transaction(**changes)), P).collect()
    assert got.reason == reason


def test_earliest_complete_copy(raw):
    copies = [transaction(offset=0, pre_balances=[]), transaction(offset=2, post_balances=[0]), transaction(offset=1)]
    (got,) = tx.canonical_trades(raw(*copies), P).collect()
    assert got.sol_amount == 500
    assert tx.canonical_trades(raw(transaction(is_failed=True), transaction(is_vote=True)), P).count() == 0


def test_platform_and_class(raw):
    mention = [f"Program {P.launchlab} invoke", f"Program {P.swap} invoke"]
    cases = {
        # The first instruction's program counts before log lines, these before the payer, and that before inner instructions.
        ("PumpFun", None): dict(log_messages=mention),
        ("PumpSwap", None): dict(program=None, log_messages=mention),
        ("RaydiumLaunchLab", None): dict(program=None, account_keys=[b58decode_text(P.launchlab), key(1)], log_messages=[]),
        (None, None): dict(program=None, log_messages=["Program log: Instruction: Buy"]),
        ("PumpFun", "trade"): dict(log_messages=["Program log: Instruction: CreateV2", "Program log: Instruction: Sell"]),
        ("PumpFun", "create"): dict(log_messages=["Program log: Instruction: Migrate", "Program log: Instruction: CreateV2"]),
        ("PumpFun", "migrate"): dict(log_messages=["Program log: Instruction: Migrate"]),
        ("PumpSwap", "trade"): dict(program=P.swap, log_messages=["Program log: Instruction: Buy"]),
        ("RaydiumLaunchLab", "trade"): dict(program=P.launchlab, log_messages=["Program log: Instruction: SellExactIn"]),
        ("RaydiumLaunchLab", "create"): dict(program=P.launchlab, log_messages=["Program log: Instruction: InitializeV2"]),
        ("RaydiumLaunchLab", "migrate"): dict(program=P.launchlab, log_messages=["Program log: Instruction: MigrateToAmm"]),
    }
    rows = raw(*[transaction(offset=i, **changes) for i, changes in enumerate(cases.values())])
    got = tx.with_platform_and_class(rows, P).orderBy("topic_offset").collect()
    assert [(r.platform, r.event_class) for r in got] == list(cases)


def test_swap_trade(raw):
    sell = dict(program=P.swap, log_messages=["Program log: Instruction: Sell", "Program log: Instruction: Buy"])
    (got,) = tx.swap_trades(raw(transaction(**sell), transaction(signature=3, **sell | {"inner_instructions": []})), P).collect()
    assert tuple(got) == (b58encode_bytes(b"\1" * 64), text(13), "mint", text(10), False, 500, 88, ARRIVAL)


def test_token_creation(raw):
    strings = b"".join(struct.pack("<I", len(s)) + s for s in ("Käse".encode(), b"KS", b""))
    event = bytes(16) + strings + bytes(128) + struct.pack("<qQQQQ", EVENT, 1, 2, 3, 2**64 - 1)
    inner = [(0, [(0, b"\x14\x06"), *[(0, b"\0")] * 13, (0, event)])]
    create = dict(instructions=[(4, b""), (4, b""), (4, bytes(8) + strings + key(9))], inner_instructions=inner, log_messages=["Program log: Instruction: CreateV2"])
    cut = create | {"instructions": [(4, b""), (4, b""), (4, bytes(8) + strings + b"short")]}
    (got,) = tx.token_creations(raw(transaction(**create), transaction(signature=3, **cut)), P).collect()
    assert tuple(got) == (
        b58encode_bytes(b"\1" * 64), text(11), text(12), text(10), text(9), "Käse", "KS", None, 6, MOMENT, 1, 2, 3, 2**64 - 1,
    )


def test_migration(raw):
    data = laid_out(176, k16=1, k48=2, u80=3, u88=4, u96=5, k104=6, i136=EVENT, k144=7)
    logs = ["Program log: Instruction: Migrate"]
    rows = [transaction(signature=i, inner_instructions=[(0, [(0, b"x"), (0, d)])], log_messages=logs) for i, d in ((1, data), (3, data[:175]))]
    (got,) = tx.token_migrations(raw(*rows), P).collect()
    assert tuple(got) == (b58encode_bytes(b"\1" * 64), text(1), text(2), 3, 4, 5, text(6), MOMENT, text(7), "Migrated", "PumpSwap")


def test_accounts(spark):
    data = {
        "curve": (P.curve, laid_out(151, u8=1, u16=2, u24=3, u32=2**64 - 1, u40=5, b48=1, k49=6)),
        "pool": (P.swap, laid_out(301, u8=7, u16=8)),
        "launchlab": (P.launchlab, laid_out(429, b18=6, b19=9, u37=10, u45=11)),
        "token_account": (P.token2022, laid_out(165, k0=12, k32=13, u64=14)),
        "mint": (P.token, laid_out(82, b44=6)),
        "unknown": (P.curve, laid_out(39)),
    }
    rows = [(name, owner, d, 1, 2, 3, ARRIVAL) for name, (owner, d) in data.items()] * 2
    df = spark.createDataFrame(rows, SCHEMAS["account_snapshots"])
    assert {r.pubkey: r.kind for r in acc.account_kind(df, P).collect()} == {name: name for name in data}
    common = {"write_version": 3, "slot": 2, "ingest_ts": ARRIVAL}

    def only(found) -> dict:
        (row,) = found.collect()
        return row.asDict()

    assert only(acc.curve_snapshots(df, P)) == common | {
        "pubkey": "curve", "virtual_token_reserves": 1, "virtual_sol_reserves": 2, "real_token_reserves": 3, "real_sol_reserves": 2**64 - 1,
        "token_total_supply": 5, "complete": True, "creator": text(6),
    }
    assert only(acc.pool_snapshots(df, P)) == common | {"pubkey": "pool", "token_a_reserves": 7, "token_b_reserves": 8}
    assert only(acc.launchlab_snapshots(df, P)) == common | {
        "pubkey": "launchlab", "base_decimals": 6, "quote_decimals": 9, "virtual_base": 10, "virtual_quote": 11,
    }
    assert only(acc.token_accounts(df, P)) == {"pubkey": "token_account", "write_version": 3, "mint": text(12), "holder": text(13), "amount": 14, "slot": 2}
    tokens = spark.createDataFrame([("mint", 9), ("other", 6)], "mint string, decimals short")
    assert only(acc.mint_decimals(df, tokens, P)) == {"mint": "mint", "decimals": 6, "catalog_decimals": 9, "agrees": False}
