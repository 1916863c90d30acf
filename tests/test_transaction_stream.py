"""The transaction stream stores what the batch jobs return, once, also after a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from dexlake.operators.transactions import TRADE_COLUMNS
from dexlake.plans import queries as jobs
from dexlake.sources.tables import message_id, read_table
from dexlake.streaming.transactions import start_transaction_stream
from dexlake.trade_table import TradeTable
from tests.compare import spark_rows


def test_stream_equals_batch_jobs(spark, sf001, scratch_dir):
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    raw = read_table(spark, sf001, "raw_tx")
    middle = raw.agg(F.percentile_approx("received_ts", 0.5)).first()[0]

    def drain():
        query = start_transaction_stream(spark, f"{source}/*", out, checkpoint=f"{scratch_dir}/ckpt")
        query.awaitTermination(600)
        assert query.exception() is None

    raw.where(F.col("received_ts") <= middle).coalesce(1).write.parquet(f"{source}/a")
    drain()
    raw.where(F.col("received_ts") > middle).coalesce(1).write.parquet(f"{source}/b")
    drain()
    # The same deliveries again, as after a restart from an older offset.
    raw.where(F.col("received_ts") > middle).coalesce(1).write.parquet(f"{source}/c")
    drain()

    trades = TradeTable(spark, f"{out}/trades").read().select(*TRADE_COLUMNS)
    assert spark_rows(trades) == spark_rows(jobs.ingest_raw_trades(spark, sf001).select(*TRADE_COLUMNS))
    key = ["topic_partition", "topic_offset"]
    archive = spark.read.parquet(f"{out}/archive").select(*key, "platform")
    want = read_table(spark, sf001, "raw_tx").select(*key).distinct()
    assert spark_rows(archive.select(*key)) == spark_rows(want)
    topics = spark.read.parquet(f"{out}/events").select("key", "topic").distinct()
    published = jobs.publish_tx_events(spark, sf001).where("decoded").select(F.col("signature").alias("key"), "topic")
    assert spark_rows(topics) == spark_rows(published)
    refused = spark.read.parquet(f"{out}/events_rejects")
    assert refused.count() > 0 and refused.where("reason is null or received_ts is null").count() == 0
    for path in spark.read.parquet(f"{out}/events").inputFiles():
        times = [r[0] for r in spark.read.parquet(path).coalesce(1).select("received_ts").collect()]
        assert times == sorted(times)


def test_message_ids_differ_between_topics(spark):
    rows = [(topic, partition, offset) for topic in ("a", "b") for partition in (0, 1) for offset in (0, 1, 2**38)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long").withColumn("id", message_id(["a", "b"]))
    assert df.select("id").distinct().count() == len(rows)
    assert [r["offset"] for r in df.orderBy("id").collect()] == sorted(r[2] for r in rows)
