"""Classify and decode raw transactions.

Each function adds or selects columns of a ``raw_tx``-shaped DataFrame with
built-in expressions only; base58 text is the one Arrow-batched helper and is
applied after filters and deduplication so it runs on as few rows as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.binary import (
    U64,
    b58,
    b58_key,
    b58decode_text,
    byte_hex,
    bytes_at,
    bytes_at_dyn,
    first_byte_is,
    i64_hex,
    u64_at,
    u64_hex,
    u_le_dyn,
    strict_base64_decode,
    to_signed64,
)
from dexlake.functions.once import computed_once
from dexlake.functions.text import any_line, first_line, first_match, parse_u64
from dexlake.programs import Programs

DELIVERY_KEY = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["received_ts", "topic_partition", "topic_offset"]

CURVE, SWAP, LAUNCHLAB = "PumpFun", "PumpSwap", "RaydiumLaunchLab"

# Log-line markers of the three platforms' instructions and events.
CURVE_TRADE_PREFIX = "Program log: SwapEvent"
CURVE_BUY = "Program log: Instruction: Buy"
CURVE_SELL = "Program log: Instruction: Sell"
CURVE_CREATE = "Program log: Instruction: CreateV2"
CURVE_MIGRATE = "Program log: Instruction: Migrate"
LAUNCHLAB_TRADE = ("Instruction: BuyExactIn", "Instruction: SellExactIn")
LAUNCHLAB_CREATE = "Instruction: Initialize"
LAUNCHLAB_MIGRATE = "Instruction: MigrateTo"
PROGRAM_DATA = "Program data: "
FEE_LOG_PREFIX = "Program log: Pump Fees Program: get_fees "
FEE_LOG_KEYS = [
    "trade_size_lamports",
    "fee_lamports",
    "fee_basis_points",
    "creator_fee_lamports",
    "creator_fee_basis_points",
    "market_cap_lamports",
]

# Order in which the canonical trade's fields are extracted; the first null
# one names the reason a candidate is rejected.
TRADE_FIELD_ORDER = [
    "signature", "blockhash", "signer", "fee_payer", "creator", "fee_recipient", "mint", "bonding_curve", "user",
    "is_pump_pool", "ix_name", "is_buy", "sol_amount", "token_amount", "trade_size_lamports", "transaction_fee",
    "fee_lamports", "fee_basis_points", "creator_fee_lamports", "creator_fee_basis_points", "decimals",
    "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
    "market_cap_lamports", "track_volume", "total_unclaimed_tokens", "total_claimed_tokens", "current_sol_volume",
    "last_update_timestamp",
]

# Column order of the canonical 33-column trade table.
TRADE_COLUMNS = [
    "signature", "slot", "blockhash", "signer", "fee_payer", "user", "creator", "fee_recipient", "mint",
    "bonding_curve", "is_pump_pool", "ix_name", "is_buy", "sol_amount", "token_amount", "trade_size_lamports",
    "transaction_fee", "fee_lamports", "fee_basis_points", "creator_fee_lamports", "creator_fee_basis_points",
    "decimals", "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
    "market_cap_lamports", "track_volume", "total_unclaimed_tokens", "total_claimed_tokens", "current_sol_volume",
    "last_update_timestamp", "ts",
]


# --------------------------------------------------------------------------- platform and class


def _platform_of_key(key: Column, programs: Programs) -> Column:
    expr = None
    for name, pid in programs.platforms:
        cond = key == F.lit(b58decode_text(pid))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def program_at(keys: Column, index: Column) -> Column:
    """Program key of an instruction: ``account_keys[program_id_index]``, null when out of range."""
    return F.get(keys, index)


def platform(programs: Programs) -> Column:
    """Platform of a transaction by ordered evidence.

    (a) program of the first instruction; (b) the first of swap, curve, launchlab
    whose id appears inside any log line; (c) the fee payer key itself; (d) program
    of the first instruction of the first inner group.
    """
    keys = F.col("account_keys")
    by_first_ix = _platform_of_key(program_at(keys, F.get(F.col("instructions"), 0)["program_id_index"]), programs)
    logs = F.col("log_messages")
    by_logs = (
        F.when(any_line(logs, lambda l: l.contains(programs.swap)), F.lit(SWAP))
        .when(any_line(logs, lambda l: l.contains(programs.curve)), F.lit(CURVE))
        .when(any_line(logs, lambda l: l.contains(programs.launchlab)), F.lit(LAUNCHLAB))
    )
    by_payer = _platform_of_key(F.get(keys, 0), programs)
    first_inner = F.get(F.get(F.col("inner_instructions"), 0)["instructions"], 0)
    by_inner = _platform_of_key(program_at(keys, first_inner["program_id_index"]), programs)
    return F.coalesce(by_first_ix, by_logs, by_payer, by_inner)


def curve_event_class(logs: Column) -> Column:
    """trade before create before migrate; a creation with an initial buy is a trade."""
    trade = any_line(logs, lambda l: l.startswith(CURVE_TRADE_PREFIX) | l.contains(CURVE_BUY) | l.contains(CURVE_SELL))
    return (
        F.when(trade, F.lit("trade"))
        .when(any_line(logs, lambda l: l.contains(CURVE_CREATE)), F.lit("create"))
        .when(any_line(logs, lambda l: l.contains(CURVE_MIGRATE)), F.lit("migrate"))
    )


def swap_event_class(logs: Column) -> Column:
    return F.when(any_line(logs, lambda l: l.contains(CURVE_BUY) | l.contains(CURVE_SELL)), F.lit("trade"))


def launchlab_event_class(logs: Column) -> Column:
    trade = any_line(logs, lambda l: l.contains(LAUNCHLAB_TRADE[0]) | l.contains(LAUNCHLAB_TRADE[1]))
    return (
        F.when(trade, F.lit("trade"))
        .when(any_line(logs, lambda l: l.contains(LAUNCHLAB_CREATE)), F.lit("create"))
        .when(any_line(logs, lambda l: l.contains(LAUNCHLAB_MIGRATE)), F.lit("migrate"))
    )


def with_platform_and_class(raw: DataFrame, programs: Programs) -> DataFrame:
    """Add ``platform`` and ``event_class`` (class rules depend on the platform).

    The log lines are searched once per row, however many conditions read the two columns.
    """
    logs = F.col("log_messages")
    df = computed_once(raw, platform=platform(programs))
    cls = (
        F.when(F.col("platform") == CURVE, curve_event_class(logs))
        .when(F.col("platform") == SWAP, swap_event_class(logs))
        .when(F.col("platform") == LAUNCHLAB, launchlab_event_class(logs))
    )
    return computed_once(df, event_class=cls)


def classified(raw: DataFrame, programs: Programs) -> DataFrame:
    """Transactions that are neither votes nor failures, all deliveries, with ``platform`` and ``event_class``.

    A table that has both columns already, as one stored by platform and class
    does, is taken as it is.
    """
    if {"platform", "event_class"} <= set(raw.columns):
        return raw
    return with_platform_and_class(raw.where(~F.col("is_vote") & ~F.col("is_failed")), programs)


def prefilter(raw: DataFrame, program_ids: list[str]) -> DataFrame:
    """Node-side subscription filter: mentions a listed program, not a vote, not failed."""
    ids = F.array(*[F.lit(b58decode_text(p)) for p in program_ids])
    return raw.where(~F.col("is_vote") & ~F.col("is_failed") & F.arrays_overlap(F.col("account_keys"), ids))


# --------------------------------------------------------------------------- log fields


def instruction_name(logs: Column) -> Column:
    """Trade instruction from the first matching log line, BuyExactSolIn before Buy before Sell."""

    def name(l: Column) -> Column:
        return (
            F.when(l.contains("Instruction: BuyExactSolIn"), F.lit("buy_exact_sol_in"))
            .when(l.contains("Instruction: Buy"), F.lit("buy"))
            .when(l.contains("Instruction: Sell"), F.lit("sell"))
        )

    return first_match(logs, name)


def is_buy_of(ix_name: Column) -> Column:
    return F.when(ix_name.isNotNull(), ix_name.startswith("buy"))


def log_direction(logs: Column) -> Column:
    """'Sell' or 'Buy' from the first line naming either, Sell tested first within a line."""
    return first_match(
        logs,
        lambda l: F.when(l.contains("Instruction: Sell"), F.lit("Sell")).when(l.contains("Instruction: Buy"), F.lit("Buy")),
    )


def fee_log_value(logs: Column, key: str) -> Column:
    """First fee-program log value for ``key`` that parses as an unsigned 64-bit integer."""
    prefix = f"{FEE_LOG_PREFIX}{key}="
    return first_match(logs, lambda l: F.when(l.startswith(prefix), parse_u64(F.substring(l, len(prefix) + 1, 1 << 30))))


def is_pump_pool(logs: Column) -> Column:
    prefix = f"{FEE_LOG_PREFIX}is_pump_pool="
    line = first_line(logs, lambda l: l.startswith(prefix))
    rest = F.substring(line, len(prefix) + 1, 1 << 30)
    return F.when(rest == "true", F.lit(True)).when(rest == "false", F.lit(False))


def trade_payload(logs: Column) -> Column:
    """Trade event bytes: base64 after 'Program data: ' in the first line starting with it."""
    line = first_line(logs, lambda l: l.startswith(PROGRAM_DATA))
    return strict_base64_decode(F.substring(line, len(PROGRAM_DATA) + 1, 1 << 30))


# --------------------------------------------------------------------------- balances and moves


def largest_post_balance_owner(balances: Column) -> Column:
    """Owner of the largest post token balance; unparsable amounts rank lowest, later element wins ties."""
    ranked = F.transform(
        balances,
        lambda x, i: F.struct(
            parse_u64(x["amount"]).isNotNull().alias("ok"),
            F.coalesce(parse_u64(x["amount"]), F.lit(0).cast(U64)).alias("amount"),
            i.alias("i"),
            x["owner"].alias("owner"),
        ),
    )
    return F.array_max(ranked)["owner"]


def sol_moved(pre: Column, post: Column, fee: Column) -> Column:
    """|(pre[0] - post[0]) - fee| of the fee payer; null when a balance list is empty."""
    d = "decimal(38,0)"
    delta = F.get(pre, 0).cast(d) - F.get(post, 0).cast(d) - fee.cast(d)
    return F.abs(delta).cast(U64)


def tokens_moved(inner: Column, group: int) -> Column:
    """u64 at data byte 1 of the first transfer (data[0] = 12) in inner group ``group``."""
    ix = F.get(F.filter(F.get(inner, group)["instructions"], lambda x: first_byte_is(x["data"], 12)), 0)
    return u64_at(ix["data"], 1)


# --------------------------------------------------------------------------- dedupe


def earliest_per(df: DataFrame, key: str | list[str], order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    ``min_by`` is partially aggregated before the shuffle, so a key with many
    copies never gathers them in one task.
    """
    keys = [key] if isinstance(key, str) else key
    cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*cols), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


# --------------------------------------------------------------------------- trade payload


PAYLOAD_U64 = {
    "sol_amount": 40,
    "token_amount": 48,
    "virtual_sol_reserves": 97,
    "virtual_token_reserves": 105,
    "real_sol_reserves": 113,
    "real_token_reserves": 121,
    "fee_basis_points": 161,
    "fee_lamports": 169,
    "creator_fee_basis_points": 209,
    "creator_fee_lamports": 217,
    "total_unclaimed_tokens": 226,
    "total_claimed_tokens": 234,
    "current_sol_volume": 242,
}
PAYLOAD_KEYS = {"mint": 8, "event_user": 57, "fee_recipient": 129, "creator": 177}


def payload_fields(payload: Column, hex_col: Column, len_col: Column, names: list[str] | None = None) -> dict:
    """Column expressions of the 258-byte trade event; keys are raw bytes under ``<name>_raw``.

    ``hex_col`` and ``len_col`` are the payload's hex text and byte length,
    computed once per row and shared by every field.
    """
    h, n = hex_col, len_col
    ts_s = i64_hex(h, n, 89)
    cols = {name: u64_hex(h, n, off) for name, off in PAYLOAD_U64.items()}
    cols["event_ts"] = F.when(ts_s.between(-62135596800, 253402300799), F.timestamp_seconds(ts_s))
    cols["is_buy"] = byte_hex(h, n, 56) != 0
    cols["track_volume"] = byte_hex(h, n, 225) != 0
    cols["last_update_timestamp"] = i64_hex(h, n, 250)
    for name, off in PAYLOAD_KEYS.items():
        cols[f"{name}_raw"] = bytes_at(payload, off, 32)
    if names is not None:
        cols = {k: v for k, v in cols.items() if k in names}
    return cols


# --------------------------------------------------------------------------- canonical trades


def curve_trade_candidates(raw: DataFrame, programs: Programs) -> DataFrame:
    """Curve-platform trades that are neither votes nor failures, all deliveries."""
    return classified(raw, programs).where((F.col("platform") == CURVE) & (F.col("event_class") == "trade"))


def decode_curve_trades(candidates: DataFrame) -> DataFrame:
    """Every canonical trade field of each candidate, raw keys still binary.

    Output has ``signature_raw`` and the arrival columns so callers can
    deduplicate before the base58 step.
    """
    logs, keys = F.col("log_messages"), F.col("account_keys")
    df = candidates.select(
        F.col("signature").alias("signature_raw"),
        F.col("slot").cast(U64).alias("slot"),
        F.col("recent_blockhash").alias("blockhash_raw"),
        F.get(keys, 0).alias("signer_raw"),
        F.get(F.col("pre_token_balances"), 0)["mint"].alias("mint"),
        F.get(F.col("pre_token_balances"), 0)["decimals"].cast("smallint").alias("decimals"),
        largest_post_balance_owner(F.col("post_token_balances")).alias("bonding_curve"),
        instruction_name(logs).alias("ix_name"),
        sol_moved(F.col("pre_balances"), F.col("post_balances"), F.col("fee")).alias("sol_amount"),
        tokens_moved(F.col("inner_instructions"), 0).alias("token_amount"),
        *[fee_log_value(logs, k).alias(k) for k in FEE_LOG_KEYS],
        is_pump_pool(logs).alias("is_pump_pool"),
        F.col("fee").cast(U64).alias("transaction_fee"),
        trade_payload(logs).alias("payload"),
        F.col("received_ts"),
        F.col("topic_partition"),
        F.col("topic_offset"),
    )
    df = computed_once(computed_once(df, payload=F.col("payload")), _ph=F.hex("payload"), _pl=F.length("payload"))
    wanted = [
        "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
        "track_volume", "total_unclaimed_tokens", "total_claimed_tokens", "current_sol_volume",
        "last_update_timestamp", "creator_raw", "fee_recipient_raw",
    ]
    df = computed_once(df, **payload_fields(F.col("payload"), F.col("_ph"), F.col("_pl"), wanted))
    return df.drop("_ph", "_pl", "payload").withColumn("is_buy", is_buy_of(F.col("ix_name")))


def encode_trade_keys(decoded: DataFrame) -> DataFrame:
    """Base58 text of the raw key columns, then the 33 trade columns plus arrival columns."""
    return decoded.select(
        b58_key("signature_raw", 64).alias("signature"),
        "slot",
        b58_key("blockhash_raw", 32).alias("blockhash"),
        b58("signer_raw").alias("signer"),
        b58("signer_raw").alias("fee_payer"),
        F.col("bonding_curve").alias("user"),
        b58_key("creator_raw", 32).alias("creator"),
        b58_key("fee_recipient_raw", 32).alias("fee_recipient"),
        *[c for c in TRADE_COLUMNS if c not in {"signature", "slot", "blockhash", "signer", "fee_payer", "user",
                                                   "creator", "fee_recipient", "ts"}],
        F.col("received_ts").alias("ts"),
        "signature_raw",
        "reason",
    )


# Trade fields that are text of a raw key: the raw column and its length in bytes, if fixed.
RAW_KEYS = {
    "signature": ("signature_raw", 64), "blockhash": ("blockhash_raw", 32), "signer": ("signer_raw", None),
    "fee_payer": ("signer_raw", None), "user": ("bonding_curve", None), "creator": ("creator_raw", 32),
    "fee_recipient": ("fee_recipient_raw", 32),
}


def first_missing_field() -> Column:
    """The first trade field, in extractor order, that a decoded candidate lacks; null for a complete one.

    It reads the raw columns, so a later filter on it is a filter on one column.
    """

    def missing(field: str) -> Column:
        raw, size = RAW_KEYS.get(field, (field, None))
        absent = F.col(raw).isNull()
        return absent | (F.length(raw) != size) if size else absent

    return F.coalesce(*[F.when(missing(c), F.lit(c)) for c in TRADE_FIELD_ORDER])


def canonical_trades_with_reason(raw: DataFrame, programs: Programs) -> DataFrame:
    """One row per distinct curve-trade signature with all 33 fields and ``reason``.

    The earliest complete copy counts; without one, the earliest copy.
    ``reason`` is null for a complete trade, else the first missing field in
    extractor order.  Deduplication runs on the raw signature bytes before any
    text encoding, and only narrow decoded columns cross the shuffle.
    """
    decoded = decode_curve_trades(curve_trade_candidates(raw, programs))
    decoded = computed_once(decoded, reason=first_missing_field()).withColumn("incomplete", F.col("reason").isNotNull())
    return encode_trade_keys(earliest_per(decoded, "signature_raw", ["incomplete", *ARRIVAL_ORDER]))


def canonical_trades(raw: DataFrame, programs: Programs) -> DataFrame:
    """The canonical 33-column trade table: complete candidates only."""
    return canonical_trades_with_reason(raw, programs).where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def trade_rejects(raw: DataFrame, programs: Programs) -> DataFrame:
    return canonical_trades_with_reason(raw, programs).where(F.col("reason").isNotNull()).select("signature", "reason")


# --------------------------------------------------------------------------- swap trades


def swap_trades(raw: DataFrame, programs: Programs) -> DataFrame:
    """Eight-field swap-pool trade records, one per signature, complete rows only."""
    df = classified(raw, programs).where((F.col("platform") == SWAP) & (F.col("event_class") == "trade"))
    keys = F.col("account_keys")
    narrow = df.select(
        F.col("signature").alias("signature_raw"),
        F.get(keys, 3).alias("pool_raw"),
        F.get(F.col("pre_token_balances"), 0)["mint"].alias("mint"),
        F.get(keys, 0).alias("user_raw"),
        (log_direction(F.col("log_messages")) == "Buy").alias("is_buy"),
        sol_moved(F.col("pre_balances"), F.col("post_balances"), F.col("fee")).alias("sol_amount"),
        tokens_moved(F.col("inner_instructions"), 1).alias("token_amount"),
        *ARRIVAL_ORDER,
    )
    firsts = earliest_per(narrow, "signature_raw")
    out = firsts.select(
        b58_key("signature_raw", 64).alias("signature"),
        b58_key("pool_raw", 32).alias("pool"),
        "mint",
        b58("user_raw").alias("user"),
        "is_buy",
        "sol_amount",
        "token_amount",
        F.col("received_ts").alias("ts"),
    )
    return out.dropna()


# --------------------------------------------------------------------------- creations and migrations


def _borsh_string(data: Column, offset: Column) -> tuple[Column, Column]:
    """(text, next offset) of a u32-length-prefixed UTF-8 string at a per-row offset."""
    n = u_le_dyn(data, offset, 4).cast("bigint")
    raw = bytes_at_dyn(data, offset + 4, n)
    return F.try_validate_utf8(raw.cast("string")), F.when(raw.isNotNull(), offset + 4 + n)


def _ts_or_null(seconds: Column) -> Column:
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))


def token_creations(raw: DataFrame, programs: Programs) -> DataFrame:
    """Token-created records of curve transactions with a CreateV2 instruction log."""
    df = classified(raw, programs).where(
        (F.col("platform") == CURVE) & any_line(F.col("log_messages"), lambda l: l.contains("Instruction: CreateV2"))
    )
    keys, inner = F.col("account_keys"), F.col("inner_instructions")
    d = F.get(F.col("instructions"), 2)["data"]
    e = F.get(F.get(inner, 0)["instructions"], 14)["data"]
    all_inner = F.flatten(F.transform(inner, lambda g: g["instructions"]))
    dec_ix = F.get(F.filter(all_inner, lambda x: first_byte_is(x["data"], 20)), 0)
    df = df.select(
        F.col("signature").alias("signature_raw"),
        F.get(keys, 0).alias("user_raw"),
        F.get(keys, 1).alias("mint_raw"),
        F.get(keys, 2).alias("curve_raw"),
        d.alias("d"),
        e.alias("e"),
        byte_hex(F.hex(dec_ix["data"]), F.length(dec_ix["data"]), 1).alias("decimals"),
        *ARRIVAL_ORDER,
    )
    df = computed_once(df, d=F.col("d"), e=F.col("e"))
    # The instruction's data from byte 8 and its event's from byte 16 hold the same three strings.
    df = df.withColumn("_at", F.lit(8).cast("bigint")).withColumn("_n", F.lit(16).cast("bigint"))
    for field in ("name", "symbol", "uri_text"):
        text, after = _borsh_string(F.col("d"), F.col("_at"))
        df = computed_once(df, **{field: text, "_at": after, "_n": _borsh_string(F.col("e"), F.col("_n"))[1]})
    df = df.withColumn("creator_raw", bytes_at_dyn(F.col("d"), F.col("_at"), 32))
    # Four keys stand between the event's strings and its numbers.
    df = computed_once(df, _n=F.col("_n") + 128)
    n = F.col("_n")
    df = df.withColumns(
        {
            "created_ts": _ts_or_null(to_signed64(u_le_dyn(F.col("e"), n, 8))),
            "virtual_token_reserves": u_le_dyn(F.col("e"), n + 8, 8),
            "virtual_sol_reserves": u_le_dyn(F.col("e"), n + 16, 8),
            "real_token_reserves": u_le_dyn(F.col("e"), n + 24, 8),
            "token_total_supply": u_le_dyn(F.col("e"), n + 32, 8),
        }
    ).drop("d", "e", "_at", "_n")
    firsts = earliest_per(df, "signature_raw")
    out = firsts.select(
        b58_key("signature_raw", 64).alias("signature"),
        b58_key("mint_raw", 32).alias("mint"),
        b58_key("curve_raw", 32).alias("bonding_curve"),
        b58_key("user_raw", 32).alias("user"),
        b58_key("creator_raw", 32).alias("creator"),
        "name",
        "symbol",
        F.when(F.col("uri_text") != "", F.col("uri_text")).alias("uri"),
        F.col("decimals").cast("smallint").alias("decimals"),
        "created_ts",
        "virtual_token_reserves",
        "virtual_sol_reserves",
        "real_token_reserves",
        "token_total_supply",
        F.col("uri_text").isNotNull().alias("_uri_ok"),
    )
    required = [c for c in out.columns if c not in ("uri", "_uri_ok")]
    return out.dropna(subset=required).where("_uri_ok").drop("_uri_ok")


def token_migrations(raw: DataFrame, programs: Programs) -> DataFrame:
    """Migration records: last instruction of inner group 0 carries user, mint, amounts, curve, time, pool."""
    df = classified(raw, programs).where((F.col("platform") == CURVE) & (F.col("event_class") == "migrate"))
    ixs = F.get(F.col("inner_instructions"), 0)["instructions"]
    d = F.get(ixs, F.size(ixs) - 1)["data"]
    df = df.select(F.col("signature").alias("signature_raw"), d.alias("d"), *ARRIVAL_ORDER)
    firsts = earliest_per(df.where(F.length("d") >= 176), "signature_raw")
    dd = F.col("d")
    out = firsts.select(
        b58_key("signature_raw", 64).alias("signature"),
        b58(bytes_at(dd, 16, 32)).alias("user"),
        b58(bytes_at(dd, 48, 32)).alias("mint"),
        u64_at(dd, 80).alias("token_amount"),
        u64_at(dd, 88).alias("sol_amount"),
        u64_at(dd, 96).alias("fee"),
        b58(bytes_at(dd, 104, 32)).alias("bonding_curve"),
        _ts_or_null(to_signed64(u64_at(dd, 136))).alias("migrated_ts"),
        b58(bytes_at(dd, 144, 32)).alias("pool"),
        F.lit("Migrated").alias("status"),
        F.lit(SWAP).alias("platform"),
    )
    return out.dropna()


# --------------------------------------------------------------------------- address dictionary


def address_dictionary(raw: DataFrame) -> DataFrame:
    """Every distinct raw key and signature with its base58 text and kind."""
    keys = raw.select(F.explode("account_keys").alias("raw"))
    sigs = raw.select(F.col("signature").alias("raw"))
    distinct = keys.unionByName(sigs).where(F.col("raw").isNotNull()).distinct()
    return distinct.select(
        "raw",
        b58("raw").alias("text"),
        F.when(F.length("raw") == 64, F.lit("signature")).otherwise(F.lit("key")).alias("kind"),
    )
