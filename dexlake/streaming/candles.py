"""Hourly trade candles maintained by a checkpointed stream over the trade topic.

Per micro-batch: events that arrive more than ``late_after_minutes`` after
their event time go to a ``late`` side table; the rest are reduced to the first
arrival of each signature not seen in an earlier batch and stored; the candles
of every (mint, hour) the batch touched are recomputed from the first arrivals
stored for those days (copies of a trade carry its time), and replace the old
ones; candles and first arrivals of other days are not read.  All writes
are keyed by batch id, so a retried batch rewrites the same files and the
final candles equal the batch job over the on-time events, however the input
was split (as long as batches follow arrival order).  The stream carries an
event-time watermark of the same delay, so the engine's own bookkeeping
(progress reports, state cleanup of later stateful steps) follows event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake import sinks
from dexlake.operators import analytics as an
from dexlake.operators import envelopes as env
from dexlake.operators import pricing as pr
from dexlake.operators import state as st
from dexlake.sources.tables import read_stream

KEY = ["mint", "window_start"]


def is_late(late_after_minutes: int):
    return F.col("ingest_ts") > F.col("ts") + F.expr(f"INTERVAL {late_after_minutes} MINUTES")


def day_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd").cast("int")


def candle_table(spark: SparkSession, out: str) -> sinks.KeyedState:
    """The candles in one part for each day."""
    return sinks.KeyedState(spark, f"{out}/candles", day_of(F.col("window_start")))


def _stored(spark: SparkSession, path: str, upto: int, days: tuple[int, int]) -> DataFrame | None:
    """First arrivals that earlier batches stored for a range of days; other days' files are not read."""
    if not sinks.exists(spark, path):
        return None
    return spark.read.parquet(path).where((F.col("batch") <= upto) & F.col("day").between(*days)).drop("batch", "day")


def process_candle_batch(events: DataFrame, batch_id: int, out: str, late_after_minutes: int, table: sinks.KeyedState) -> None:
    spark = events.sparkSession
    events.persist()
    try:
        late = is_late(late_after_minutes)
        events.where(late).select("msg_id", "signature", "mint", "ts", "ingest_ts").write.mode("overwrite").parquet(
            f"{out}/late/batch={batch_id}"
        )
        day = day_of(F.col("ts"))
        days = events.where(~late).agg(F.min(day), F.max(day)).first()
        if days[0] is None:
            return
        firsts = an.first_arrivals(events.where(~late)).drop("copies")
        seen = _stored(spark, f"{out}/firsts", batch_id - 1, days)
        new = firsts if seen is None else firsts.join(seen.select("signature"), "signature", "left_anti")
        new.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{out}/firsts/batch={batch_id}")

        hour = an.hour_of(F.col("ts")).alias("window_start")
        touched = spark.read.schema(new.schema).parquet(f"{out}/firsts/batch={batch_id}").select("mint", hour).distinct()
        stored = _stored(spark, f"{out}/firsts", batch_id, days)
        in_touched = stored.withColumn("window_start", hour).join(touched, KEY, "left_semi").drop("window_start")
        fresh = an.candles(st.accepted_events(pr.with_trade_pricing(in_touched)))
        table.merge(fresh, lambda old, new: old.join(new, KEY, "left_anti").unionByName(new), batch_id)
    finally:
        events.unpersist()


def start_candle_stream(
    spark: SparkSession,
    source: str,
    out: str,
    late_after_minutes: int = 30,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the candle stream over a folder of ``bus_messages`` Parquet files; returns the StreamingQuery."""
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/candle_stream"
    events = env.trade_events(read_stream(spark, source, "bus_messages", files_per_trigger))
    events = events.withWatermark("ts", f"{late_after_minutes} minutes")
    out = out.rstrip("/")
    table = candle_table(spark, out)
    writer = events.writeStream.foreachBatch(
        lambda df, batch_id: process_candle_batch(df, batch_id, out, late_after_minutes, table)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_candles(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(newest candles, all late events) written by the candle stream."""
    out = out.rstrip("/")
    late = spark.read.parquet(f"{out}/late").drop("batch")
    return candle_table(spark, out).read(), late
