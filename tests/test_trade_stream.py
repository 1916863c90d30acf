"""The checkpointed trade processor ends in the same state however its input is split."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dexlake.plans import queries as jobs
from dexlake.sources.tables import read_table
from dexlake.streaming.trades import read_outputs, start_trade_stream
from tests.compare import spark_rows


def _split_messages(spark, root: str, folder: str, parts: int) -> None:
    """Write bus_messages as ``parts`` files, each a range of arrival order, oldest first."""
    msgs = read_table(spark, root, "bus_messages")
    bounds = msgs.select(F.percentile_approx("msg_id", [i / parts for i in range(1, parts)]).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("msg_id") > lo)
        if hi is not None:
            cond = cond & (F.col("msg_id") <= hi)
        msgs.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))
        # file streams pick up files in modification order
        os.utime(os.path.join(folder, f"part={i:03d}"))


def test_stream_in_batches_equals_batch_jobs(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    _split_messages(spark, sf001, source, 4)
    q = start_trade_stream(
        spark, os.path.join(source, "*"), out, checkpoint=os.path.join(scratch_dir, "ckpt"), files_per_trigger=1
    )
    q.awaitTermination(600)
    assert q.exception() is None
    tables = read_outputs(spark, out)

    fact = jobs.process_trade_stream(spark, sf001)
    assert spark_rows(tables["trades"].select(*fact.columns)) == spark_rows(fact)

    prices = jobs.latest_price_state(spark, sf001)
    assert spark_rows(tables["price_state"].select(*prices.columns)) == spark_rows(prices)

    progress = jobs.latest_progress_state(spark, sf001)
    assert spark_rows(tables["progress_state"].select(*progress.columns)) == spark_rows(progress)

    # a restart over the same checkpoint finds nothing new and changes nothing
    again = start_trade_stream(
        spark, os.path.join(source, "*"), out, checkpoint=os.path.join(scratch_dir, "ckpt"), files_per_trigger=1
    )
    again.awaitTermination(600)
    assert tables["trades"].count() == read_outputs(spark, out)["trades"].count()


def test_candle_stream_equals_batch_candles(spark, sf001, scratch_dir):
    from dexlake.operators import envelopes as env
    from dexlake.streaming.candles import is_late, read_candles, start_candle_stream

    source = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "candles")
    _split_messages(spark, sf001, source, 3)
    q = start_candle_stream(
        spark, os.path.join(source, "*"), out, checkpoint=os.path.join(scratch_dir, "ckpt"), files_per_trigger=1
    )
    q.awaitTermination(600)
    assert q.exception() is None
    candles, late = read_candles(spark, out)
    want = jobs.streaming_trade_candles(spark, sf001)
    assert spark_rows(candles.select(*want.columns)) == spark_rows(want)
    events = env.trade_events(read_table(spark, sf001, "bus_messages"))
    assert late.count() == events.where(is_late(30)).count()
