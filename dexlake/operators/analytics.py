"""Time-window analytics, lifecycle views, reconciliation and ingest health."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlake.functions.binary import U64

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def yyyymm(ts: Column) -> Column:
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


# --------------------------------------------------------------------------- trade events


def first_arrivals(events: DataFrame) -> DataFrame:
    """One event per signature: the smallest (ingest_ts, msg_id), with the number of copies."""
    cols = [c for c in events.columns if c != "signature"]
    agg = events.groupBy("signature").agg(
        F.min_by(F.struct(*cols), F.struct("ingest_ts", "msg_id")).alias("_e"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("signature", *[F.col(f"_e.{c}").alias(c) for c in cols], "copies")


def candles(events: DataFrame) -> DataFrame:
    """Hourly OHLC, buy/sell volume, fees, trade count and distinct traders per mint.

    ``events`` carry price, ts, signature, is_buy, sol_amount, fee columns and
    signer.  All aggregates are partial-aggregation friendly (min_by/max_by,
    sums, and a two-phase distinct count), so a hot mint-hour is combined
    map-side before the shuffle.
    """
    df = events.withColumn("window_start", hour_of(F.col("ts")))
    order = F.struct("ts", "signature")
    zero = F.lit(0).cast(U64)
    agg = df.groupBy("mint", "window_start").agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.when(F.col("is_buy"), F.col("sol_amount")).otherwise(zero)).alias("_buy"),
        F.sum(F.when(~F.col("is_buy"), F.col("sol_amount")).otherwise(zero)).alias("_sell"),
        F.sum(F.col("fee_lamports") + F.col("creator_fee_lamports")).alias("_fees"),
        F.countDistinct("signer").alias("traders"),
    )
    return agg.select(
        "mint", "window_start", "open_price", "high_price", "low_price", "close_price", "trades",
        F.col("_buy").cast(U64).alias("buy_volume_lamports"),
        F.col("_sell").cast(U64).alias("sell_volume_lamports"),
        F.col("_fees").cast(U64).alias("fees_lamports"),
        "traders",
    )


def dedupe_within_horizon(events: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Keep an event unless an earlier kept event of its signature arrived at most ``horizon_seconds`` before it.

    Which copy is kept depends on the copy kept before it, so each task walks
    its signatures once in arrival order.  It holds one batch and the last
    kept arrival, however often a signature is delivered.
    """
    horizon = horizon_seconds * 1_000_000

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last = None, 0
        for batch in batches:
            keep = []
            for signature, at in zip(batch["signature"].to_pylist(), batch["at"].to_pylist()):
                keep.append(signature != current or at - last > horizon)
                if keep[-1]:
                    current, last = signature, at
            yield batch.filter(pa.array(keep, pa.bool_())).select(["msg_id", "signature", "ingest_ts"])

    ordered = (
        events.select("msg_id", "signature", "ingest_ts", F.unix_micros("ingest_ts").alias("at"))
        .repartition("signature")
        .sortWithinPartitions("signature", "at", "msg_id")
    )
    return ordered.mapInArrow(walk, ordered.drop("at").schema)


def unique_traders(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct signers per mint and UTC day with mergeable HLL sketches.

    Sketches stay exact in their list mode (small counts) and have about 1.6%
    standard error at lg_k = 12; day sketches can be unioned into any coarser rollup.
    """
    df = events.withColumn("day", utc_date(F.col("ts")))
    agg = df.groupBy("mint", "day").agg(F.hll_sketch_agg("signer", lg_k).alias("_s"))
    return agg.select("mint", "day", F.hll_sketch_estimate("_s").alias("traders"))


# --------------------------------------------------------------------------- lifecycle


def token_lifecycle(created: DataFrame, migrated: DataFrame) -> DataFrame:
    c = created.groupBy("mint").agg(
        F.min_by(F.struct("created_ts", "creator", "name", "symbol"), F.struct("created_ts", "signature")).alias("_c")
    )
    m = migrated.groupBy("mint").agg(F.min_by(F.struct("migrated_ts", "pool"), F.struct("migrated_ts", "signature")).alias("_m"))
    j = c.join(m, "mint", "full_outer")
    return j.select(
        "mint",
        F.col("_c.created_ts").alias("created_ts"),
        F.col("_c.creator").alias("creator"),
        F.col("_c.name").alias("name"),
        F.col("_c.symbol").alias("symbol"),
        F.col("_m.migrated_ts").alias("migrated_ts"),
        F.col("_m.pool").alias("pool"),
        F.when(F.col("_m").isNotNull(), F.lit("Migrated")).otherwise(F.lit("Created")).alias("status"),
    )


def newest_tokens(lifecycle: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest-created tokens, rank 1 newest, ties by smaller mint (a top-k, planned as TakeOrdered)."""
    top = lifecycle.where(F.col("created_ts").isNotNull()).orderBy(F.col("created_ts").desc(), F.col("mint").asc()).limit(n)
    w = Window.orderBy(F.col("created_ts").desc(), F.col("mint").asc())
    return top.select(F.row_number().over(w).alias("rank"), "mint", "created_ts", "name", "symbol")


def monthly_partitions(trades: DataFrame) -> DataFrame:
    df = trades.withColumn("yyyymm", yyyymm(F.col("ts")))
    return df.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("mint").alias("mints"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


# --------------------------------------------------------------------------- reconciliation


def slot_gaps(slots: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Runs of slots missing between consecutive distinct slots.

    Slots are bucketed by range; gaps inside a bucket come from a window
    partitioned by bucket, gaps across buckets from the small per-bucket
    (min, max) table.  No window ever runs over the whole slot set in one task.
    """
    s = slots.select(F.col("slot").cast("bigint").alias("slot")).where(F.col("slot").isNotNull()).distinct()
    s = s.withColumn("bucket", F.floor(F.col("slot") / bucket_size))
    w = Window.partitionBy("bucket").orderBy("slot")
    inner = s.withColumn("next", F.lead("slot").over(w)).where(F.col("next") - F.col("slot") > 1).select("slot", "next")
    edges = s.groupBy("bucket").agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    wb = Window.orderBy("bucket")
    across = edges.withColumn("next", F.lead("lo").over(wb)).where(F.col("next") - F.col("hi") > 1).select(
        F.col("hi").alias("slot"), "next"
    )
    gaps = inner.unionByName(across)
    return gaps.select(
        (F.col("slot") + 1).cast(U64).alias("gap_start"),
        (F.col("next") - 1).cast(U64).alias("gap_end"),
        (F.col("next") - F.col("slot") - 1).cast(U64).alias("missing"),
    )


def missing_trades(decoded: DataFrame, existing: DataFrame) -> DataFrame:
    """Decoded trades whose signature the existing trade table lacks (anti join on signature)."""
    return decoded.join(existing.select("signature"), "signature", "left_anti")


# --------------------------------------------------------------------------- ingest health


def ingest_health(raw: DataFrame, trades_with_reason: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: rows, distinct signatures, trades, rejects and worst delivery lag."""
    r = raw.withColumn("hour", hour_of(F.col("received_ts")))
    lag = F.when(
        F.col("block_time").isNotNull(),
        F.expr("(unix_micros(received_ts) - block_time * 1000000) div 1000000"),
    )
    base = r.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("signature").alias("signatures"),
        F.max(lag).alias("max_lag_seconds"),
    )
    t = trades_with_reason.withColumn("hour", hour_of(F.col("ts"))).groupBy("hour").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("trades"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects"),
    )
    j = base.join(t, "hour", "left")
    return j.select(
        "hour", "rows", "signatures",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
        F.col("max_lag_seconds").cast("bigint").alias("max_lag_seconds"),
    )
