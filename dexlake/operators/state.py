"""Latest-state tables folded from trade events, and keyed merges into existing state.

State is "last arrival wins": each key keeps the fields of its event with the
greatest (ingest_ts, msg_id), the first arrival's time as ``created_at`` and
the last's as ``updated_at``.  The fold is an associative ``max_by``/``min``/``max``
aggregate, so it is partially aggregated before the shuffle (a hot mint never
lands whole in one task) and folding a prefix, then merging the rest, gives the
same rows as folding everything at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.arith import to_i64
from dexlake.operators.pricing import RESERVES, with_trade_pricing

ARRIVAL = ["ingest_ts", "msg_id"]


def accepted_events(priced: DataFrame) -> DataFrame:
    """Trade events that pass every pricing and progress invariant."""
    return priced.where(F.size("rejects") == 0)


def _last_by_key(df: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    last = F.max_by(F.struct(*[c.alias(n) for n, c in fields.items()]), F.struct(*ARRIVAL)).alias("_last")
    newest = F.max(F.struct(*ARRIVAL)).alias("_newest")
    agg = df.groupBy(key).agg(last, F.min("ingest_ts").alias("created_at"), newest)
    times = [F.col("_newest.ingest_ts").alias("updated_at"), F.col("_newest.msg_id").alias("updated_by")]
    return agg.select(key, *[F.col("_last")[n].alias(n) for n in fields], "created_at", *times)


def latest_prices(priced: DataFrame) -> DataFrame:
    """Latest price per mint (the price state table)."""
    fields = {
        "bonding_curve": F.col("bonding_curve"),
        "last_signature": F.col("signature"),
        "price": F.col("price"),
        "source": F.lit("PfTrade"),
        "direction": F.when(F.col("is_buy"), F.lit("Buy")).otherwise(F.lit("Sell")),
        "decimals": F.col("decimals"),
        **{c: to_i64(F.col(c)) for c in RESERVES},
        "ts": F.col("ts"),
    }
    return _last_by_key(accepted_events(priced), "mint", fields)


def latest_progress(priced: DataFrame) -> DataFrame:
    """Latest bonding-curve progress per curve; the curve's mint is overwritten by its last event."""
    fields = {
        "mint": F.col("mint"),
        "last_signature": F.col("signature"),
        "decimals": F.col("decimals"),
        **{c: to_i64(F.col(c)) for c in RESERVES},
        "progress_bps": F.col("progress_bps"),
        "progress_pct": F.col("progress_pct"),
        "price_lamports": F.col("price"),
        "market_cap_lamports": to_i64(F.col("market_cap_lamports")),
        "is_migrated": F.col("is_migrated"),
        "is_pre_migration": F.col("is_pre_migration"),
        "is_tradeable": F.col("is_tradeable"),
    }
    return _last_by_key(accepted_events(priced), "bonding_curve", fields)


def progress_cache_rows(priced: DataFrame) -> DataFrame:
    """Progress cache keyed by mint: every field of the last event, real slot and event time."""
    fields = {
        "bonding_curve": F.col("bonding_curve"),
        "progress_bps": F.col("progress_bps"),
        "progress_pct": F.col("progress_pct"),
        "is_migrated": F.col("is_migrated"),
        "is_pre_migration": F.col("is_pre_migration"),
        "is_tradeable": F.col("is_tradeable"),
        "price_lamports": F.col("price"),
        **{c: to_i64(F.col(c)) for c in RESERVES},
        "last_trade_slot": to_i64(F.col("slot")),
        "last_update_ts": F.col("ts"),
    }
    return _last_by_key(accepted_events(priced), "mint", fields)


def state_from_trades(trades: DataFrame) -> DataFrame:
    """Price and progress per mint after its last accepted trade by time and signature, from the stored trade table."""
    fields = ["bonding_curve", F.col("signature").alias("last_signature"), "price", "progress_bps", "is_migrated"]
    last = F.max_by(F.struct(*fields, *[to_i64(F.col(c)).alias(c) for c in RESERVES]), F.struct("ts", "signature")).alias("_last")
    agg = accepted_events(with_trade_pricing(trades)).groupBy("mint").agg(
        last, F.min("ts").alias("created_at"), F.max("ts").alias("updated_at")
    )
    return agg.select("mint", "_last.*", "created_at", "updated_at")


def merge_last_wins(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge two folded state tables of the same shape: the later arrival wins, ``created_at`` is the first.

    Arrivals at the same ``updated_at`` are told apart by their message, ``updated_by``.
    """
    cols = [c for c in existing.columns if c != key]
    both = existing.unionByName(incoming.select(key, *cols))
    picked = both.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "updated_by")).alias("_w"), F.min("created_at").alias("_created")
    )
    return picked.select(key, *[F.col("_created" if c == "created_at" else f"_w.{c}").alias(c) for c in cols])


PRICE_CACHE_METADATA = ["name", "symbol", "uri", "description", "twitter", "telegram", "website", "image"]
PRICE_CACHE_COLUMNS = [
    "mint", "bonding_curve", "price", "source", "direction", "decimals", "virtual_token_reserves",
    "virtual_sol_reserves", "real_token_reserves", "real_sol_reserves", *PRICE_CACHE_METADATA, "ts", "created_at",
    "updated_at",
]


def merge_price_cache(cached: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge latest prices into the price cache by mint.

    Trade fields are overwritten, metadata kept unless the incoming row carries
    some, ``created_at`` kept from the cache, ``updated_at`` from the incoming row.
    Both sides are keyed by mint, so the full outer join shuffles each once.
    """
    inc = incoming
    for c in PRICE_CACHE_METADATA:
        if c not in inc.columns:
            inc = inc.withColumn(c, F.lit(None).cast("string"))
    i, c = inc.alias("i"), cached.alias("c")
    joined = c.join(i, F.col("c.mint") == F.col("i.mint"), "full_outer")
    has_new = F.col("i.mint").isNotNull()

    def pick(col: str) -> Column:
        if col == "mint":
            return F.coalesce(F.col("i.mint"), F.col("c.mint"))
        if col in PRICE_CACHE_METADATA:
            return F.when(has_new, F.coalesce(F.col(f"i.{col}"), F.col(f"c.{col}"))).otherwise(F.col(f"c.{col}"))
        if col == "created_at":
            return F.when(F.col("c.mint").isNotNull(), F.col("c.created_at")).otherwise(F.col("i.created_at"))
        return F.when(has_new, F.col(f"i.{col}")).otherwise(F.col(f"c.{col}"))

    return joined.select(*[pick(col).alias(col) for col in PRICE_CACHE_COLUMNS])
