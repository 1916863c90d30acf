"""Price updates of tracked accounts, as the account subscriber publishes them.

Snapshots of bonding curves, swap pools and launchlab pools are decoded in one
scan.  Which of them are published depends on the tracked set: the newest one,
or, in a replay, the one that was in force when the snapshot arrived.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.binary import U64, byte_hex, u64_hex
from dexlake.operators import accounts as acc
from dexlake.operators.routing import JSON_OPTIONS
from dexlake.programs import Programs


class Market(NamedTuple):
    """How accounts of one platform are read and published."""

    platform: str
    event_type: str
    topic: str
    address: str
    source: str
    least_bytes: int
    reserves: dict[str, int]  # field and its place in the account's data


MARKETS = {
    "curve": Market(
        "PumpFun", "PF_PRICE_UPDATED", "pf_price_event", "bonding_curve", "PumpFunBondingCurve", 40,
        {"virtual_token_reserves": 8, "virtual_sol_reserves": 16, "real_token_reserves": 24, "real_sol_reserves": 32},
    ),
    "swap": Market(
        "PumpSwap", "PS_PRICE_UPDATED", "ps_price_event", "pool", "PumpSwapPool", 24, {"token_a_reserves": 8, "token_b_reserves": 16}
    ),
    "launchlab": Market(
        "RaydiumLaunchLab", "RLL_PRICE_UPDATED", "rll_price_event", "pool_state", "RaydiumLaunchLabPoolState", 53,
        {"virtual_base": 37, "virtual_quote": 45},
    ),
}
DECIMALS = {"base_decimals": 18, "quote_decimals": 19}
UPDATE_COLUMNS = [
    "pubkey", "write_version", "platform", "event_type", "topic", "reserve_1", "reserve_2", "reserve_3", "reserve_4", "ts",
]
MINUTE = 60


def market_updates(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """``UPDATE_COLUMNS`` and both decimals of every market account snapshot, copies once."""
    owners = {getattr(programs, name): market for name, market in MARKETS.items()}
    owner, size = F.col("owner"), F.length("data")
    long_enough = reduce(Column.__or__, [(owner == o) & (size >= m.least_bytes) for o, m in owners.items()])

    def by_owner(value) -> Column:
        """The value of the snapshot's market, null where it has none."""
        found = [(o, v) for o, m in owners.items() if (v := value(m)) is not None]
        return F.coalesce(*[F.when(owner == o, v) for o, v in found])

    def reserve(i: int) -> Column:
        places = lambda m: [*m.reserves.values(), None, None][i]
        return by_owner(lambda m: None if places(m) is None else u64_hex(F.col("_h"), F.col("_n"), places(m))).cast(U64)

    rows = snapshots.where(long_enough).withColumn("_h", F.hex("data")).withColumn("_n", size)
    is_launchlab = owner == programs.launchlab
    return rows.select(
        "pubkey", "write_version",
        *[by_owner(lambda m, c=c: F.lit(getattr(m, c))).alias(c) for c in ("platform", "event_type", "topic")],
        *[reserve(i).alias(f"reserve_{i + 1}") for i in range(4)],
        F.col("ingest_ts").alias("ts"),
        *[F.when(is_launchlab, byte_hex(F.col("_h"), F.col("_n"), at)).alias(name) for name, at in DECIMALS.items()],
    ).dropDuplicates(acc.SNAPSHOT_KEY)


def price_updates(snapshots: DataFrame, tracked: DataFrame, programs: Programs) -> DataFrame:
    """Updates of the accounts in ``tracked``."""
    addresses = tracked.select(F.col("address").alias("pubkey")).distinct()
    return market_updates(snapshots, programs).join(addresses, "pubkey", "left_semi")


def sets_by_minute(msgs: DataFrame, until: Column) -> DataFrame:
    """For each minute up to ``until``, the offset of the set in force at its start, and the sets that arrive within it.

    Each valid message replaces the set, unless one with a greater offset came
    before it.  A minute is one row, so the table grows with the time covered
    and not with the snapshots.
    """
    minute = F.unix_seconds("ingest_ts") - F.pmod(F.unix_seconds("ingest_ts"), F.lit(MINUTE))
    arrival = F.struct(F.col("ingest_ts").alias("at"), "sub_offset")
    changes = acc.parse_subscriptions(msgs).where("valid").groupBy(minute.alias("minute")).agg(
        F.array_sort(F.collect_list(arrival)).alias("within"), F.max("sub_offset").alias("latest")
    )
    rows = changes.select("minute", "within", "latest").alias("c")
    # A frame over one row for each minute in which the set changed.
    before = F.expr("max(latest) over (order by minute rows between unbounded preceding and 1 preceding)")
    after = F.expr("lead(minute) over (order by minute)")
    rows = rows.select("*", before.alias("before"), after.alias("next"))
    quiet = F.sequence(F.col("minute") + MINUTE, F.coalesce(F.col("next") - MINUTE, F.unix_seconds(until)), F.lit(MINUTE).cast("bigint"))
    none = F.array().cast(rows.schema["within"].dataType)
    has_quiet = F.coalesce(F.col("next") - MINUTE, F.unix_seconds(until)) >= F.col("minute") + MINUTE
    following = rows.where(has_quiet).select(F.explode(quiet).alias("minute"), F.greatest("before", "latest").alias("in_force"), none.alias("within"))
    return rows.select("minute", F.col("before").alias("in_force"), "within").unionByName(following)


def replayed_updates(snapshots: DataFrame, msgs: DataFrame, programs: Programs) -> DataFrame:
    """Updates of accounts that were tracked when their snapshot arrived, with the ``sub_offset`` of that set.

    Each update finds its minute's sets, picks the one in force at its own time,
    and is kept if that set names its account.
    """
    updates = market_updates(snapshots, programs)
    sets = sets_by_minute(msgs, snapshots.agg(F.max("ingest_ts")).scalar())
    minute = F.unix_seconds("ts") - F.pmod(F.unix_seconds("ts"), F.lit(MINUTE))
    arrived = F.transform(F.filter("within", lambda s: s["at"] <= F.col("ts")), lambda s: s["sub_offset"])
    placed = updates.withColumn("minute", minute).join(sets, "minute").withColumn("sub_offset", F.greatest("in_force", F.array_max(arrived)))
    tracked = acc.parse_subscriptions(msgs).where("valid").select("sub_offset", F.explode(F.map_keys("tracked")).alias("pubkey"))
    return placed.join(tracked, ["sub_offset", "pubkey"]).select(*UPDATE_COLUMNS, *DECIMALS, "sub_offset")


def envelope(updates: DataFrame) -> Column:
    """The JSON message of an update: its event type, and a record with the fields of its market."""

    def message(market: Market) -> Column:
        extra = list(DECIMALS) if market.platform == "RaydiumLaunchLab" else []
        reserves = [F.col(f"reserve_{i}").alias(name) for i, name in enumerate(market.reserves, 1)]
        record = F.struct(F.col("pubkey").alias(market.address), F.lit(market.source).alias("source"), "ts", *extra, *reserves)
        return F.when(updates["platform"] == market.platform, F.to_json(F.struct("event_type", record.alias("data")), JSON_OPTIONS))

    return F.coalesce(*map(message, MARKETS.values()))


def write_updates(updates: DataFrame, path: str) -> None:
    """Messages by topic under ``path``, which an earlier write of the same updates may hold; keys are the accounts."""
    rows = updates.select("topic", F.col("pubkey").alias("key"), envelope(updates).alias("value"), "write_version", "ts")
    rows.sortWithinPartitions("topic", "ts").write.mode("overwrite").partitionBy("topic").parquet(path)
