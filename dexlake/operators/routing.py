"""Topic routing and event envelopes for transaction events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.binary import b58_key
from dexlake.operators import transactions as tx
from dexlake.programs import Programs

# (platform, event class) -> (topic, event type, record tag); one routing table for every producer.
TX_ROUTES = [
    ("PumpFun", "trade", "pf_trade_event", "PF_CH_TRADE_OCCURRED", "PfChTradeOccurred"),
    ("PumpFun", "create", "pf_create_event", "PF_TOKEN_CREATED", "PfTokenCreated"),
    ("PumpFun", "migrate", "pf_migrate_event", "PF_TOKEN_MIGRATED", "PfTokenMigrated"),
    ("PumpSwap", "trade", "ps_trade_event", "PS_TRADE_OCCURRED", "PsTradeOccurred"),
    ("RaydiumLaunchLab", "trade", "rll_trade_event", "RLL_TRADE_OCCURRED", "RllTradeOccurred"),
    ("RaydiumLaunchLab", "create", "rll_create_event", "RLL_TOKEN_CREATED", "RllTokenCreated"),
    ("RaydiumLaunchLab", "migrate", "rll_migrate_event", "RLL_TOKEN_MIGRATED", "RllTokenMigrated"),
]

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _route(platform: Column, cls: Column, idx: int) -> Column:
    expr = None
    for r in TX_ROUTES:
        cond = (platform == r[0]) & (cls == r[1])
        expr = F.when(cond, F.lit(r[idx])) if expr is None else expr.when(cond, F.lit(r[idx]))
    return expr


def envelope(event_type: str, tag: str, record: Column) -> Column:
    """Externally tagged envelope: {"event_type": T, "data": {Tag: record}}."""
    body = F.struct(F.lit(event_type).alias("event_type"), F.struct(record.alias(tag)).alias("data"))
    return F.to_json(body, JSON_OPTIONS)


def tx_events(raw: DataFrame, programs: Programs) -> DataFrame:
    """One routed event per recognised transaction signature, with its envelope when it decodes.

    ``raw`` may be a table stored by platform and event class; each decoder then
    reads its own class only.
    """
    base = tx.classified(raw, programs).where(F.col("platform").isNotNull() & F.col("event_class").isNotNull())
    narrow = base.select(
        F.col("signature").alias("signature_raw"), "platform", "event_class", *tx.ARRIVAL_ORDER
    )
    firsts = tx.earliest_per(narrow, "signature_raw").select(
        b58_key("signature_raw", 64).alias("signature"), "platform", "event_class", "received_ts"
    )
    # Complete trades are picked by a conditional value rather than a filter, so
    # no predicate over the 33 decoded fields is pushed into the other branches.
    trades = tx.canonical_trades_with_reason(raw, programs)
    # The earliest copy gives the class, so other classes' copies can't hold the creation that is published.
    created = tx.token_creations(base.where(F.col("event_class") == "create"), programs)
    migrated = tx.token_migrations(raw, programs)
    swaps = tx.swap_trades(raw, programs)
    values = (
        trades.select("signature", F.lit("PumpFun").alias("platform"), F.lit("trade").alias("event_class"),
                      F.when(F.col("reason").isNull(), envelope("PF_CH_TRADE_OCCURRED", "PfChTradeOccurred", F.struct(*tx.TRADE_COLUMNS))).alias("value"))
        .unionByName(created.select("signature", F.lit("PumpFun").alias("platform"), F.lit("create").alias("event_class"),
                                    envelope("PF_TOKEN_CREATED", "PfTokenCreated", F.struct(
                                        "mint", "bonding_curve", "name", "symbol", "uri", "creator", "decimals",
                                        F.col("created_ts").alias("ts"))).alias("value")))
        .unionByName(migrated.select("signature", F.lit("PumpFun").alias("platform"), F.lit("migrate").alias("event_class"),
                                     envelope("PF_TOKEN_MIGRATED", "PfTokenMigrated", F.struct(
                                         "mint", "bonding_curve", "pool", "status", "platform",
                                         F.col("migrated_ts").alias("ts"))).alias("value")))
        .unionByName(swaps.select("signature", F.lit("PumpSwap").alias("platform"), F.lit("trade").alias("event_class"),
                                  envelope("PS_TRADE_OCCURRED", "PsTradeOccurred", F.struct(
                                      "signature", "pool", "mint", "user", "is_buy", "sol_amount", "token_amount", "ts")).alias("value")))
    )
    # A creation with an initial buy decodes as a creation and as a trade; the
    # class of the transaction says which of the two is published.
    j = firsts.join(values, ["signature", "platform", "event_class"], "left")
    return j.select(
        "signature",
        _route(F.col("platform"), F.col("event_class"), 2).alias("topic"),
        _route(F.col("platform"), F.col("event_class"), 3).alias("event_type"),
        F.col("value").isNotNull().alias("decoded"),
        "value",
        "received_ts",
    )


def archive_rows(raw: DataFrame, programs: Programs) -> DataFrame:
    """Archive content: one row per delivery (exact copies once), with block date and platform partitions."""
    d = raw.dropDuplicates(tx.DELIVERY_KEY)
    block_date = F.coalesce(
        F.date_from_unix_date(F.floor(F.col("block_time") / 86400).cast("int")),
        F.date_from_unix_date(F.floor(F.unix_micros("received_ts") / 86_400_000_000).cast("int")),
    )
    return d.withColumn("block_date", block_date).withColumn("platform", tx.platform(programs))
