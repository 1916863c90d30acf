"""Live feeds keyed by mint: price updates for subscribers, creations and migrations.

Each feed is an equi-join of subscriptions to events on the mint, bounded in
time by the subscription's arrival, so the same function serves a batch replay
and a stream-static join (subscriptions as the static side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlake.functions.text import trim_space
from dexlake.operators import analytics as an
from dexlake.operators import envelopes as env
from dexlake.operators import pricing as pr
from dexlake.operators import resolve as rs
from dexlake.operators import state as st

# Subscriptions, and updates, of a mint that one block holds on average, at most.
BLOCK = 1000


def price_subscriptions(requests: DataFrame) -> DataFrame:
    """(req_offset, channel, mint, received_ts) of well-formed requests, the identifier trimmed."""
    parsed = rs.parse_requests(requests).where(F.col("well_formed"))
    return parsed.select("req_offset", "channel", trim_space(F.col("raw_identifier")).alias("mint"), "received_ts")


def paired_by_mint(subs: DataFrame, updates: DataFrame) -> DataFrame:
    """Each subscription with each update of its mint.

    A popular mint makes most of the pairs, so its subscriptions and updates are
    cut into blocks, and each pair of blocks can go to a task of its own.
    """

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("mint").agg(F.ceil(F.count("*") / BLOCK).alias(name))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        df = df.join(sizes, "mint").withColumn(own, F.pmod(F.xxhash64(key), f"{own}_blocks"))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_blocks") - 1)))
        return df.drop("sub_blocks", "update_blocks")

    sizes = blocks(subs, "sub_blocks").join(blocks(updates, "update_blocks"), "mint")
    subs, updates = dealt(subs, "req_offset", "sub", "update"), dealt(updates, "msg_id", "update", "sub")
    return subs.hint("merge").join(updates, ["mint", "sub", "update"]).drop("sub", "update")


def price_feed(requests: DataFrame, trade_events: DataFrame) -> DataFrame:
    """One row per (subscription, accepted first-arrival trade of its mint arriving no earlier than it)."""
    trades = st.accepted_events(pr.with_trade_pricing(an.first_arrivals(trade_events)))
    updates = trades.select(
        "mint", "msg_id", "signature", "price",
        F.when(F.col("is_buy"), F.lit("Buy")).otherwise(F.lit("Sell")).alias("direction"),
        "ts", "ingest_ts",
    )
    subs = price_subscriptions(requests)
    joined = paired_by_mint(subs, updates).where(F.col("ingest_ts") >= F.col("received_ts"))
    return joined.select("req_offset", "channel", "mint", "msg_id", "signature", "price", "direction", "ts", "ingest_ts")


# ------------------------------------------------------------------- one channel per token


def token_addresses(tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """(kind, address, mint) of every address a token goes by: its mint, bonding curve, pools and pool states."""
    own = tokens.select("mint").unionByName(pools.select("mint"))

    def addresses(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.where(F.col(column).isNotNull()).select(F.lit(kind).alias("kind"), F.col(column).alias("address"), "mint")

    rows = addresses(own, "mint", "mint").unionByName(addresses(tokens, "bonding_curve", "bonding_curve"))
    return rows.unionByName(addresses(pools, "pool", "pool")).unionByName(addresses(pools, "pool_state", "pool_state")).distinct()


def priced_updates(msgs: DataFrame, tokens: DataFrame, addresses: DataFrame) -> DataFrame:
    """(msg_id, mint, ingest_ts, ts, price) of each valid price message and each token its account belongs to."""
    topics = env.topics_of("PF_PRICE_UPDATED") + env.topics_of("PS_PRICE_UPDATED")
    parsed = env.parse_messages(
        msgs.where(F.col("topic").isin(*topics)), ["PF_PRICE_UPDATED", "RLL_PRICE_UPDATED", "PS_PRICE_UPDATED"]
    ).where(F.col("reason").isNull())
    kind = (
        F.when(F.col("event_type") == "PF_PRICE_UPDATED", F.lit("bonding_curve"))
        .when(F.col("event_type") == "PS_PRICE_UPDATED", F.lit("pool"))
        .otherwise(F.lit("pool_state"))
    )

    def by_kind(curve, pool, pool_state):
        return F.when(F.col("kind") == "bonding_curve", curve).when(F.col("kind") == "pool", pool).otherwise(pool_state)

    pf, ps, rll = F.col("pf_price"), F.col("ps_price"), F.col("rll_price")
    updates = parsed.withColumn("kind", kind).withColumn("address", by_kind(pf["bonding_curve"], ps["pool"], rll["pool_state"]))
    decimals = tokens.select("mint", "decimals")
    return updates.join(addresses, ["kind", "address"]).join(decimals, "mint", "left").select(
        "msg_id", "mint", "ingest_ts",
        by_kind(pf["ts"], ps["ts"], rll["ts"]).alias("ts"),
        by_kind(
            pr.integer_price(pf["virtual_sol_reserves"], pf["virtual_token_reserves"], F.col("decimals")),
            pr.pool_price(ps["token_a_reserves"], ps["token_b_reserves"], F.col("decimals")),
            pr.launchlab_price(rll["virtual_base"], rll["virtual_quote"], rll["base_decimals"], rll["quote_decimals"]),
        ).alias("price"),
    )


def client_price_feed(requests: DataFrame, msgs: DataFrame, tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """Each price update once per followed token, with the number of clients that follow it by then.

    A client follows a token from its first request on, by any of the token's
    addresses.  Followers are counted within an hour and carried over from the
    hours before, so updates are never paired with followers and a busy token
    is spread over its hours.
    """
    addresses = token_addresses(tokens, pools)
    asked = price_subscriptions(requests).withColumnRenamed("mint", "address")
    follows = (
        asked.join(addresses, "address").groupBy("mint", "channel").agg(F.min("received_ts").alias("at"))
        .select("mint", "at", F.lit(1).alias("joined"))
    )
    updates = priced_updates(msgs, tokens, addresses).withColumnRenamed("ingest_ts", "at").withColumn("joined", F.lit(0))
    timeline = updates.unionByName(follows, allowMissingColumns=True).withColumn("hour", an.hour_of(F.col("at")))
    earlier = Window.partitionBy("mint").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        timeline.groupBy("mint", "hour").agg(F.sum("joined").alias("joined"))
        .select("mint", "hour", F.coalesce(F.sum("joined").over(earlier), F.lit(0)).alias("carried"))
    )
    # Requests that arrive at the same instant as an update count for it: the default frame takes in equal times.
    so_far = F.sum("joined").over(Window.partitionBy("mint", "hour").orderBy("at"))
    counted = timeline.withColumn("so_far", so_far).join(carried, ["mint", "hour"])
    return counted.withColumn("followers", F.col("so_far") + F.col("carried")).where(
        F.col("price").isNotNull() & (F.col("followers") > 0)
    ).select("msg_id", "mint", F.concat(F.lit("ws:"), "mint").alias("channel"), "price", "followers", "ts")
