"""Parse broker messages into typed events with a validity reason.

Each message body is parsed once into a VARIANT; the envelope's event type,
its tagged or untagged record and every record field are read from that one
parse.  A message is valid when its topic is known, the body is a JSON object,
the event type is one the topic carries and every field of the record is
present, non-null and, for unsigned 64-bit fields, inside 0..2^64-1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.binary import U64, U64_MAX
from dexlake.functions.text import strict_json

# Event types each topic may carry.
TOPIC_EVENT_TYPES = {
    "pf_trade_event": ["PF_CH_TRADE_OCCURRED"],
    "pf_price_event": ["PF_PRICE_UPDATED", "RLL_PRICE_UPDATED"],
    "rll_price_event": ["PF_PRICE_UPDATED", "RLL_PRICE_UPDATED"],
    "ps_price_event": ["PS_PRICE_UPDATED"],
    "pf_create_event": ["PF_TOKEN_CREATED"],
    "pf_migrate_event": ["PF_TOKEN_MIGRATED"],
    "ps_trade_event": ["PS_TRADE_OCCURRED"],
    "rll_trade_event": ["RLL_TRADE_OCCURRED"],
}

S, B, U, TS = "string", "boolean", U64, "timestamp"

# Record fields of the canonical curve trade, in record order.
TRADE_RECORD = [
    ("signature", S), ("slot", U), ("blockhash", S), ("signer", S), ("fee_payer", S), ("user", S), ("creator", S),
    ("fee_recipient", S), ("mint", S), ("bonding_curve", S), ("is_pump_pool", B), ("ix_name", S), ("is_buy", B),
    ("sol_amount", U), ("token_amount", U), ("trade_size_lamports", U), ("transaction_fee", U), ("fee_lamports", U),
    ("fee_basis_points", U), ("creator_fee_lamports", U), ("creator_fee_basis_points", U), ("decimals", "smallint"),
    ("virtual_sol_reserves", U), ("virtual_token_reserves", U), ("real_sol_reserves", U), ("real_token_reserves", U),
    ("market_cap_lamports", U), ("track_volume", B), ("total_unclaimed_tokens", U), ("total_claimed_tokens", U),
    ("current_sol_volume", U), ("last_update_timestamp", "bigint"), ("ts", TS),
]

# event type -> (JSON path of the record, fields, optional fields)
EVENT_RECORDS: dict[str, tuple[str, list[tuple[str, str]], set[str]]] = {
    "PF_CH_TRADE_OCCURRED": ("$.data.PfChTradeOccurred", TRADE_RECORD, set()),
    "PF_PRICE_UPDATED": (
        "$.data",
        [("bonding_curve", S), ("source", S), ("ts", TS), ("virtual_token_reserves", U),
         ("virtual_sol_reserves", U), ("real_token_reserves", U), ("real_sol_reserves", U)],
        set(),
    ),
    "RLL_PRICE_UPDATED": (
        "$.data",
        [("pool_state", S), ("source", S), ("ts", TS), ("base_decimals", "int"), ("quote_decimals", "int"),
         ("virtual_base", U), ("virtual_quote", U)],
        set(),
    ),
    "PS_PRICE_UPDATED": (
        "$.data",
        [("pool", S), ("source", S), ("ts", TS), ("token_a_reserves", U), ("token_b_reserves", U)],
        set(),
    ),
    "PF_TOKEN_CREATED": (
        "$.data.PfTokenCreated",
        [("mint", S), ("bonding_curve", S), ("name", S), ("symbol", S), ("uri", S), ("creator", S),
         ("decimals", "smallint"), ("ts", TS)],
        {"uri"},
    ),
    "PF_TOKEN_MIGRATED": (
        "$.data.PfTokenMigrated",
        [("mint", S), ("bonding_curve", S), ("pool", S), ("status", S), ("platform", S), ("ts", TS)],
        set(),
    ),
    "PS_TRADE_OCCURRED": (
        "$.data.PsTradeOccurred",
        [("signature", S), ("pool", S), ("mint", S), ("user", S), ("is_buy", B), ("sol_amount", U),
         ("token_amount", U), ("ts", TS)],
        set(),
    ),
    "RLL_TRADE_OCCURRED": ("$.data.RllTradeOccurred", [("signature", S), ("ts", TS)], set()),
}

RECORD_COLUMN = {
    "PF_CH_TRADE_OCCURRED": "trade",
    "PF_PRICE_UPDATED": "pf_price",
    "RLL_PRICE_UPDATED": "rll_price",
    "PS_PRICE_UPDATED": "ps_price",
    "PF_TOKEN_CREATED": "created",
    "PF_TOKEN_MIGRATED": "migrated",
    "PS_TRADE_OCCURRED": "ps_trade",
    "RLL_TRADE_OCCURRED": "rll_trade",
}


def _field(path: str, name: str, dtype: str) -> Column:
    """One record field; timestamps are read as text and parsed, numbers as wide decimals then checked."""
    p = f"{path}.{name}"
    if dtype == TS:
        return F.expr(f"try_variant_get(_v, '{p}', 'string')").try_cast("timestamp").alias(name)
    if dtype == U64:
        wide = F.expr(f"try_variant_get(_v, '{p}', 'decimal(38,0)')")
        ok = (wide >= 0) & (wide <= F.lit(str(U64_MAX)).cast("decimal(38,0)"))
        return F.when(ok, wide.cast(U64)).alias(name)
    return F.expr(f"try_variant_get(_v, '{p}', '{dtype}')").alias(name)


def _record(event_type: str) -> tuple[Column, Column]:
    """(struct of typed fields, all-required-fields-valid flag) for one event type.

    A JSON null, an absent field, a value of the wrong type or a u64 out of
    range all read back as SQL null, so one null test per field covers them.
    """
    path, fields, optional = EVENT_RECORDS[event_type]
    cols = [_field(path, n, t) for n, t in fields]
    rec = F.struct(*cols)
    complete = F.lit(True)
    for n, _t in fields:
        if n not in optional:
            complete = complete & rec[n].isNotNull()
    return rec, complete


def parse_messages(msgs: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """All message columns plus ``event_type``, ``reason``, ``key`` and one typed record column per event type.

    ``reason`` is null exactly for valid messages.  Each record column is a
    plain struct of typed fields (fields of another event type read as null),
    so reading a field never re-evaluates the whole record.  ``event_types``
    limits the records built; the caller must then have kept only topics that
    carry those types.
    """
    types = [et for et in RECORD_COLUMN if event_types is None or et in event_types]
    # The body is parsed inside a one-element generator: the optimizer pushes
    # filters below projections by substituting their expressions, which would
    # re-parse the body once per field tested, but never below a generator
    # whose output the filter reads, so each body is parsed exactly once.
    df = msgs.select("*", F.explode(F.array(strict_json("value"))).alias("_v"))
    is_object = F.expr("try_variant_get(_v, '$', 'map<string,variant>')").isNotNull()
    event_type = F.expr("try_variant_get(_v, '$.event_type', 'string')")
    known = F.col("topic").isin(*TOPIC_EVENT_TYPES)
    expected = F.create_map(*[x for t, ets in TOPIC_EVENT_TYPES.items() for x in (F.lit(t), F.array(*map(F.lit, ets)))])
    type_ok = F.coalesce(F.array_contains(expected[F.col("topic")], F.col("event_type")), F.lit(False))
    df = df.withColumn("event_type", event_type).withColumn("_obj", is_object)
    df = df.withColumns({RECORD_COLUMN[et]: _record(et)[0] for et in types}).drop("_v")

    complete = None
    for et in types:
        col = RECORD_COLUMN[et]
        _path, fields, optional = EVENT_RECORDS[et]
        ok = F.lit(True)
        for n, _t in fields:
            if n not in optional:
                ok = ok & F.col(col)[n].isNotNull()
        cond = F.col("event_type") == et
        complete = F.when(cond, ok) if complete is None else complete.when(cond, ok)
    reason = (
        F.when(~known, F.lit("unknown_topic"))
        .when(~F.col("_obj"), F.lit("bad_json"))
        .when(~type_ok, F.lit("wrong_event_type"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("missing_field"))
    )
    df = df.withColumn("reason", reason)

    def key_of(field: str) -> Column:
        vals = [
            F.when(F.col("event_type") == et, F.col(RECORD_COLUMN[et])[field])
            for et in types
            if any(n == field for n, _ in EVENT_RECORDS[et][1])
        ]
        return F.coalesce(*vals) if vals else F.lit(None).cast("string")

    key = F.when(F.col("reason").isNull(), F.coalesce(key_of("mint"), key_of("bonding_curve"), key_of("pool")))
    return df.withColumn("key", key).drop("_obj")


def topics_of(event_type: str) -> list[str]:
    """Topics that may carry ``event_type``."""
    return [t for t, ets in TOPIC_EVENT_TYPES.items() if event_type in ets]


def envelope_report(parsed: DataFrame) -> DataFrame:
    return parsed.select("msg_id", "topic", "event_type", "reason", "key")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their raw value and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "msg_id", "topic", "partition", "offset", "value", "ingest_ts", "event_type", "reason"
    )


def typed_events(parsed: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame per event type of valid messages: message columns plus the record's fields."""
    valid = parsed.where(F.col("reason").isNull())
    out = {}
    for et, col in RECORD_COLUMN.items():
        if col in parsed.columns:
            out[et] = valid.where(F.col("event_type") == et).select(
                "msg_id", "topic", "partition", "offset", "ingest_ts", f"{col}.*"
            )
    return out


def events_of(msgs: DataFrame, event_type: str) -> DataFrame:
    """Valid events of one type from the topics that carry it, parsing only that record."""
    topics = topics_of(event_type)
    parsed = parse_messages(msgs.where(F.col("topic").isin(*topics)), [t for tp in topics for t in TOPIC_EVENT_TYPES[tp]])
    return typed_events(parsed)[event_type]


def trade_events(msgs: DataFrame) -> DataFrame:
    """Valid curve-trade events of the trade topic: message id, arrival time and the 33 record fields."""
    parsed = parse_messages(msgs.where(F.col("topic") == "pf_trade_event"), ["PF_CH_TRADE_OCCURRED"])
    valid = parsed.where(F.col("reason").isNull() & (F.col("event_type") == "PF_CH_TRADE_OCCURRED"))
    return valid.select("msg_id", "partition", "offset", "ingest_ts", "trade.*")
