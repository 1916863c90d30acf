"""Account snapshots to price topics, as one checkpointed stream.

The subscription messages are read again for each micro-batch, so the tracked
set is replaced while the stream runs: a snapshot is judged by the set that was
in force when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dexlake import sinks
from dexlake.operators import price_updates as pu
from dexlake.programs import Programs
from dexlake.sources.tables import SCHEMAS, read_stream


def process_snapshots(snapshots: DataFrame, batch_id: int, subscriptions: str, out: str, programs: Programs) -> None:
    """Write the messages of one micro-batch by topic, those that no earlier batch published."""
    spark = snapshots.sparkSession
    snapshots.persist()
    try:
        msgs = spark.read.schema(SCHEMAS["subscription_msgs"]).parquet(subscriptions)
        first, last = snapshots.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
        if first is None:
            return
        updates = pu.replayed_updates(snapshots, msgs, programs).withColumnRenamed("pubkey", "key").withColumn("batch", F.lit(batch_id))
        # Copies of a snapshot carry its time of arrival.
        earlier = (F.col("batch") < batch_id) & F.col("ts").between(first, last)
        new = sinks.new_rows(spark, updates, out, ["key", "write_version"], earlier)
        pu.write_updates(new.drop("batch").withColumnRenamed("key", "pubkey"), f"{out}/batch={batch_id}")
    finally:
        snapshots.unpersist()


def start_price_stream(
    spark: SparkSession,
    source: str | DataFrame,
    subscriptions: str,
    out: str,
    programs: Programs | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish price updates of tracked accounts from a stream of snapshots; returns the StreamingQuery.

    ``source`` is a folder of ``account_snapshots`` Parquet files or a stream of
    that shape, ``subscriptions`` the folder where subscription messages land.
    Messages go to ``<out>/batch=<n>/topic=<topic>``.  ``checkpoint`` defaults
    to ``<spark.checkpoint.dir>/price_stream``.
    """
    programs, out = Programs.of(spark, programs), out.rstrip("/")
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/price_stream"
    rows = read_stream(spark, source, "account_snapshots", files_per_trigger) if isinstance(source, str) else source
    writer = rows.writeStream.foreachBatch(lambda df, batch_id: process_snapshots(df, batch_id, subscriptions, out, programs))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
