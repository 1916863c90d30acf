"""Prices and bonding-curve progress: exact integer rules and the resolver's float rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.arith import D38, floor_div, scaled_floor_div, trunc_double_to_bigint
from dexlake.functions.binary import I64_MAX


def integer_price(vsol: Column, vtok: Column, decimals: Column) -> Column:
    """floor(vsol * 10^decimals / vtok) exactly, BIGINT; null on vtok = 0, bad decimals or overflow."""
    ok = (vtok != 0) & (decimals >= 0) & (decimals <= 38)
    return F.when(ok, scaled_floor_div(vsol, vtok, decimals.cast("int"))).cast("bigint")


def integer_price_reason(vsol: Column, vtok: Column, decimals: Column, price: Column | None = None) -> Column:
    """Why :func:`integer_price` is null; pass an already computed ``price`` column to reuse it."""
    price = integer_price(vsol, vtok, decimals) if price is None else price
    return (
        F.when(vtok == 0, F.lit("zero_token_reserves"))
        .when((decimals < 0) | (decimals > 38), F.lit("bad_decimals"))
        .when(price.isNull(), F.lit("overflow"))
    )


def progress_bps(claimed: Column, real_tokens: Column) -> Column:
    """floor(claimed * 10000 / (claimed + real_tokens)), INT; null when the total is 0."""
    total = claimed.cast(D38) + real_tokens.cast(D38)
    return F.when(total > 0, floor_div(claimed.cast(D38) * 10000, total)).cast("int")


def progress_columns(bps: Column) -> dict[str, Column]:
    migrated = bps >= 10000
    return {
        "progress_bps": bps,
        "progress_pct": bps / F.lit(100.0),
        "is_migrated": migrated,
        "is_pre_migration": ~migrated,
        "is_tradeable": ~migrated,
    }


def float_curve_price(vsol: Column, vtok: Column, decimals: Column) -> Column:
    """trunc((vsol / vtok) * 10^d) in IEEE double, BIGINT; null when vtok = 0 or out of range."""
    x = (vsol.cast("double") / vtok.cast("double")) * F.pow(F.lit(10.0), decimals.cast("double"))
    return F.when(vtok != 0, trunc_double_to_bigint(x))


def pool_price(base: Column, quote: Column, decimals: Column) -> Column:
    """trunc(((q / 1e9) / (b / 10^d)) * 1e9) in IEEE double; null when an input is null or b = 0."""
    x = ((quote.cast("double") / F.lit(1e9)) / (base.cast("double") / F.pow(F.lit(10.0), decimals.cast("double")))) * F.lit(1e9)
    return F.when(base.isNotNull() & quote.isNotNull() & decimals.isNotNull() & (base != 0), trunc_double_to_bigint(x))


def launchlab_price(vbase: Column, vquote: Column, base_dec: Column, quote_dec: Column) -> Column:
    """floor(vquote * 10^9 * floor(10^bd / 10^qd) / vbase) exactly; the decimal ratio truncates to 0 when bd < qd."""
    exp = F.lit(9) + base_dec - quote_dec
    huge = (vquote > 0) & (exp > 38)
    exact = scaled_floor_div(vquote, vbase, F.least(exp, F.lit(38)))
    price = F.when(base_dec < quote_dec, F.lit(0)).when(vquote == 0, F.lit(0)).when(huge, F.lit(None)).otherwise(exact)
    return F.when(vbase != 0, price).cast("bigint")


RESERVES = ["virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves"]


def with_trade_pricing(events: DataFrame) -> DataFrame:
    """Add integer price, its reason, progress and the list of invariant rejections to trade events."""
    e = events
    vsol, vtok, dec = F.col("virtual_sol_reserves"), F.col("virtual_token_reserves"), F.col("decimals")
    df = e.withColumn("price", integer_price(vsol, vtok, dec)).withColumn(
        "price_reason", integer_price_reason(vsol, vtok, dec, F.col("price"))
    )
    bps = progress_bps(F.col("total_claimed_tokens"), F.col("real_token_reserves"))
    df = df.withColumns(progress_columns(bps))
    total = F.col("total_claimed_tokens").cast(D38) + F.col("real_token_reserves").cast(D38)
    out_of_range = F.exists(F.array(*[F.col(c) for c in RESERVES]), lambda r: r > F.lit(I64_MAX))
    reasons = F.array_compact(
        F.array(
            F.col("price_reason"),
            F.when(total == 0, F.lit("zero_total_tokens")),
            F.when(out_of_range, F.lit("reserve_out_of_range")),
        )
    )
    return df.withColumn("rejects", reasons)


def invariant_reject_counts(priced: DataFrame) -> DataFrame:
    """Events and distinct mints per rejection reason (an event may count under several)."""
    exploded = priced.select(F.explode("rejects").alias("reason"), "mint")
    return exploded.groupBy("reason").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("mint").alias("mints"))
