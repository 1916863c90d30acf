"""Views over traders, holders and markets: positions, balances, reserve history and launch cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlake.functions.binary import U64, b58
from dexlake.operators.accounts import curve_snapshots, latest_state, pool_snapshots, raw_token_accounts
from dexlake.operators.analytics import utc_date
from dexlake.programs import Programs

TOTAL = "decimal(38,0)"


def trader_positions(curve_trades: DataFrame, swap_trades: DataFrame) -> DataFrame:
    """What each trader bought and sold of each token, on its curve and in its pools together.

    Sums are exact raw units and 0 where there was no such trade.
    """
    amounts = ["mint", "is_buy", "token_amount", "sol_amount", "ts"]
    trades = curve_trades.select(F.col("signer").alias("trader"), *amounts).unionByName(
        swap_trades.select(F.col("user").alias("trader"), *amounts)
    )

    def total(column: str, bought: bool) -> Column:
        side = F.col("is_buy") if bought else ~F.col("is_buy")
        return F.sum(F.when(side, F.col(column)).otherwise(F.lit(0).cast(U64))).cast(TOTAL)

    return trades.groupBy("trader", "mint").agg(
        F.count_if("is_buy").alias("buys"),
        F.count_if(~F.col("is_buy")).alias("sells"),
        total("token_amount", True).alias("tokens_bought"),
        total("token_amount", False).alias("tokens_sold"),
        total("sol_amount", True).alias("sol_spent"),
        total("sol_amount", False).alias("sol_received"),
        F.min("ts").alias("first_trade"),
        F.max("ts").alias("last_trade"),
    )


def market_states(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """(pubkey, slot, state) of every curve and pool: the last write of each slot, ``state`` its kind and reserves."""
    none = F.lit(None).cast(U64)

    def states(decoded: DataFrame, kind: str, reserves: list) -> DataFrame:
        named = [r.alias(f"reserve_{i}") for i, r in enumerate(reserves, 1)]
        return decoded.select("pubkey", "slot", "write_version", F.struct(F.lit(kind).alias("kind"), *named).alias("state"))

    curves = states(
        curve_snapshots(snapshots, programs),
        "curve",
        [F.col(c) for c in ("virtual_token_reserves", "virtual_sol_reserves", "real_token_reserves", "real_sol_reserves")],
    )
    pools = states(
        pool_snapshots(snapshots, programs), "pool", [F.col("token_a_reserves"), F.col("token_b_reserves"), none, none]
    )
    return curves.unionByName(pools).groupBy("pubkey", "slot").agg(F.max_by("state", "write_version").alias("state"))


def state_periods(states: DataFrame, span: int = 1 << 16) -> DataFrame:
    """Periods of unchanged state per account; the last one is open (``to_slot`` null).

    An account's slots are split into spans.  Changes are found inside each
    span, and only one row per span is compared across spans, so an account
    that is written in every slot does not land in one task.
    """
    states = states.withColumn("span", F.floor(F.col("slot") / span))
    in_span = Window.partitionBy("pubkey", "span").orderBy("slot")
    across = Window.partitionBy("pubkey").orderBy("span")
    before = (
        states.groupBy("pubkey", "span")
        .agg(F.max_by("state", "slot").alias("last"))
        .select("pubkey", "span", F.lag("last").over(across).alias("carried"))
    )
    starts = (
        states.withColumn("previous", F.lag("state").over(in_span))
        .join(before, ["pubkey", "span"])
        .where(~F.col("state").eqNullSafe(F.coalesce("previous", "carried")))
        .select("pubkey", "span", "slot", "state")
    )
    after = (
        starts.groupBy("pubkey", "span")
        .agg(F.min("slot").alias("first"))
        .select("pubkey", "span", F.lead("first").over(across).alias("next_first"))
    )
    return (
        starts.withColumn("next", F.lead("slot").over(in_span))
        .join(after, ["pubkey", "span"])
        .select("pubkey", F.col("slot").alias("from_slot"), F.coalesce("next", "next_first").alias("to_slot"), "state.*")
    )


def token_holders(snapshots: DataFrame, programs: Programs, top: int = 10) -> DataFrame:
    """Holders of each token and the share of the ``top`` largest, from each account's latest snapshot.

    Balances are summed per holder on the raw keys.  Spark limits the ranking
    to ``top`` rows per token before it shuffles, so a token with very many
    holders stays cheap.
    """
    accounts = raw_token_accounts(latest_state(snapshots), programs)
    balances = accounts.groupBy("mint_raw", "holder_raw").agg(F.sum("amount").cast(TOTAL).alias("balance")).where("balance > 0")
    totals = balances.groupBy("mint_raw").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("balance").cast(TOTAL).alias("held"), F.max("balance").alias("largest")
    )
    rank = F.row_number().over(Window.partitionBy("mint_raw").orderBy(F.col("balance").desc()))
    largest = balances.withColumn("rank", rank).where(F.col("rank") <= top).groupBy("mint_raw").agg(F.sum("balance").alias("top"))
    return totals.join(largest, "mint_raw").select(
        b58("mint_raw").alias("mint"), "holders", "held", "largest",
        (F.col("top").cast("double") / F.col("held").cast("double")).alias(f"top{top}_share"),
    )


def launch_cohorts(lifecycle: DataFrame) -> DataFrame:
    """Per UTC day of creation: tokens launched, those that migrated, and the median seconds it took them."""
    seconds = (F.unix_micros("migrated_ts") - F.unix_micros("created_ts")) / F.lit(1e6)
    launched = lifecycle.where(F.col("created_ts").isNotNull())
    return launched.groupBy(utc_date(F.col("created_ts")).alias("created_date")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count("migrated_ts").alias("migrated"), F.median(seconds).alias("median_seconds")
    )
