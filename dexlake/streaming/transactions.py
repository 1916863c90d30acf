"""Raw transactions to archive, trade table and event topics, as one checkpointed stream.

Each micro-batch of raw transactions goes to three outputs:

- ``archive``: every delivery once, by block date and platform;
- ``trades``: complete curve trades by year-month, each signature once, with the
  incomplete ones and the missing field in ``trades_rejects``;
- ``events``: the encoded events by topic, ready for a broker, and those that
  don't decode in ``events_rejects``.

Archive and events are stored by batch, so a batch replayed after a failure
replaces its own files; the trade table takes only signatures that it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dexlake import sinks
from dexlake.operators import routing
from dexlake.operators import transactions as tx
from dexlake.programs import Programs
from dexlake.sources.tables import read_stream
from dexlake.trade_table import TradeTable


def archive_batch(raw: DataFrame, batch_id: int, path: str, programs: Programs) -> None:
    """Store the deliveries that no earlier batch stored."""
    rows = routing.archive_rows(raw, programs).withColumn("batch", F.lit(batch_id).cast("int"))
    first, last = rows.agg(F.min("block_date"), F.max("block_date")).first()
    if first is None:
        return
    earlier = (F.col("batch") < batch_id) & F.col("block_date").between(first, last)
    new = sinks.new_rows(raw.sparkSession, rows, path, tx.DELIVERY_KEY, earlier)
    new.drop("batch").write.mode("overwrite").partitionBy("block_date", "platform").parquet(f"{path}/batch={batch_id}")


def process_raw_batch(raw: DataFrame, batch_id: int, out: str, programs: Programs) -> None:
    """Write every output of one micro-batch under ``out``."""
    raw.persist()
    try:
        archive_batch(raw, batch_id, f"{out}/archive", programs)
        TradeTable(raw.sparkSession, f"{out}/trades").ingest(tx.canonical_trades_with_reason(raw, programs))
        events = routing.tx_events(raw, programs).persist()
        decoded = events.where("decoded").select("topic", F.col("signature").alias("key"), "value", "received_ts")
        decoded.sortWithinPartitions("topic", "received_ts", "key").write.mode("overwrite").partitionBy("topic").parquet(f"{out}/events/batch={batch_id}")
        reason = F.when(F.col("topic").startswith("rll_"), "no decoder for this platform").otherwise("incomplete or malformed record")
        refused = events.where("not decoded").select("signature", "topic", "event_type", reason.alias("reason"), "received_ts")
        sinks.write_quarantine(refused, f"{out}/events_rejects", batch_id)
        events.unpersist()
    finally:
        raw.unpersist()


def start_transaction_stream(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    programs: Programs | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest over a folder of ``raw_tx`` Parquet files or a stream of that shape.

    ``checkpoint`` defaults to ``<spark.checkpoint.dir>/transaction_stream``.
    With ``available_now`` the query drains what is there and stops.
    """
    programs = Programs.of(spark, programs)
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/transaction_stream"
    raw = read_stream(spark, source, "raw_tx", files_per_trigger) if isinstance(source, str) else source
    out = out.rstrip("/")
    writer = raw.writeStream.foreachBatch(lambda df, batch_id: process_raw_batch(df, batch_id, out, programs))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
