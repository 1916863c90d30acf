"""What trades cost and brought in: gains by oldest purchase first, and prices paid against prices quoted.

Both follow a key through time.  Rows are ordered within one day or hour of a
key, and only one row per day or hour is compared across them, so a key with
very many trades is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlake.operators.analytics import hour_of, utc_date

TOTAL = "decimal(38,0)"


def trader_gains(trades: DataFrame) -> DataFrame:
    """Cost and proceeds of the tokens each trader sold, the oldest purchases used up first.

    ``trades`` has ``trader, mint, ts, signature, venue, is_buy, token_amount,
    sol_amount``; ``venue`` orders trades of one signature.  Tokens sold beyond
    those bought so far are uncovered, and later purchases never cover them.

    By any moment the uncovered tokens are the most by which sales ever exceeded
    purchases, so running totals give the covered part of each sale.  The covered
    sales together used up the purchases from the oldest on, whichever sale took
    which, so a purchase is used as far as their total reaches into it.
    """
    amount, zero = F.col("token_amount").cast(TOTAL), F.lit(0).cast(TOTAL)
    rows = trades.where("token_amount > 0").select(
        "trader", "mint", utc_date(F.col("ts")).alias("day"), F.struct("ts", "signature", "venue").alias("at"), "is_buy",
        F.when(F.col("is_buy"), amount).otherwise(zero).alias("bought"),
        F.when(F.col("is_buy"), zero).otherwise(amount).alias("sold"),
        F.col("sol_amount").cast("double").alias("sol"),
    )
    in_day = Window.partitionBy("trader", "mint", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window).cast(TOTAL), zero)

    rows = rows.withColumn("b", total("bought", in_day)).withColumn("s", total("sold", in_day))
    rows = rows.withColumn("short", F.max((F.col("s") - F.col("b")).cast(TOTAL)).over(in_day))

    # Totals before each day, and how far sales had exceeded purchases by then.
    by_day = Window.partitionBy("trader", "mint").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("trader", "mint", "day").agg(
        F.sum("bought").cast(TOTAL).alias("day_b"), F.sum("sold").cast(TOTAL).alias("day_s"), F.max("short").alias("day_short")
    )
    days = days.withColumn("b0", total("day_b", earlier)).withColumn("s0", total("day_s", earlier))
    days = days.withColumn("reach", (F.col("s0") - F.col("b0") + F.col("day_short")).cast(TOTAL))
    days = days.withColumn("u0", F.greatest(zero, F.max("reach").over(earlier)))
    whole = Window.partitionBy("trader", "mint")
    days = days.withColumn("uncovered", F.greatest(zero, F.max("reach").over(whole)))
    days = days.withColumn("covered", (F.sum("day_s").over(whole) - F.col("uncovered")).cast(TOTAL))

    rows = rows.join(days.drop("day_b", "day_s", "day_short", "reach"), ["trader", "mint", "day"])
    ahead = F.col("s0") - F.col("b0")
    # Uncovered tokens up to and including this trade, and before it.
    until = F.greatest("u0", (ahead + F.col("short")).cast(TOTAL))
    before = F.lag("until", 1).over(Window.partitionBy("trader", "mint", "day").orderBy("at"))
    rows = rows.withColumn("until", until).withColumn("before", F.coalesce(before, "u0"))
    of_sale = F.col("sold") - (F.col("until") - F.col("before"))
    start = F.col("b0") + F.col("b") - F.col("bought")
    of_purchase = F.least(F.col("bought"), F.greatest(zero, (F.col("covered") - start).cast(TOTAL)))
    used = F.when(F.col("is_buy"), of_purchase).otherwise(of_sale).cast("double")
    share = used / (F.col("bought") + F.col("sold")).cast("double")

    def money(part: Column, bought: bool) -> Column:
        side = F.col("is_buy") if bought else ~F.col("is_buy")
        return F.sum(F.when(side, F.col("sol") * part).otherwise(F.lit(0.0)))

    return rows.withColumn("share", share).groupBy("trader", "mint").agg(
        F.first("covered").alias("tokens_covered"),
        money(F.col("share"), True).alias("cost_lamports"),
        money(F.col("share"), False).alias("proceeds_lamports"),
        F.first("uncovered").alias("tokens_uncovered"),
        (F.sum("bought") - F.first("covered")).cast(TOTAL).alias("tokens_left"),
        money(F.lit(1.0) - F.col("share"), True).alias("left_cost_lamports"),
    )


def trade_vs_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with the last quote of its bonding curve by then, and the price paid as a multiple of it.

    ``trades`` has ``signature, bonding_curve, ts, sol_amount, token_amount``, ``quotes``
    ``bonding_curve, ts, ingest_ts, msg_id`` and both virtual reserves, above 0.
    Of quotes for the same moment the last to arrive counts.  Trades without a
    quote stay, with nulls.
    """
    quoted = F.col("virtual_sol_reserves").cast("double") / F.col("virtual_token_reserves").cast("double")
    quotes = quotes.select("bonding_curve", "ts", F.struct("ts", "ingest_ts", "msg_id", quoted.alias("price")).alias("quote"))
    timeline = trades.select("bonding_curve", "ts", F.struct("signature", "sol_amount", "token_amount").alias("trade")).unionByName(
        quotes, allowMissingColumns=True
    ).withColumn("hour", hour_of(F.col("ts")))
    earlier = Window.partitionBy("bonding_curve").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.groupBy("bonding_curve", "hour").agg(F.max("quote").alias("last")).select(
        "bonding_curve", "hour", F.max("last").over(earlier).alias("carried")
    )
    # The default frame takes in rows of the same time, so a quote counts for trades of its own moment.
    so_far = F.max("quote").over(Window.partitionBy("bonding_curve", "hour").orderBy("ts"))
    found = timeline.withColumn("so_far", so_far).where("trade is not null").join(carried, ["bonding_curve", "hour"])
    quote = F.coalesce("so_far", "carried")
    sol, tokens = (F.col(f"trade.{c}").cast("double") for c in ("sol_amount", "token_amount"))
    return found.select(
        "trade.signature", "bonding_curve", quote["msg_id"].alias("quote_msg_id"),
        F.floor((F.unix_micros("ts") - F.unix_micros(quote["ts"])) / 1_000_000).cast("bigint").alias("quote_age_seconds"),
        F.when(tokens != 0, sol / tokens / quote["price"]).alias("paid_to_quoted"),
    )
