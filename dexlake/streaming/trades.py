"""The trade-topic processor as one checkpointed Structured Streaming query.

Each micro-batch of broker messages is parsed once; invalid or unknown
messages go to a quarantine with their reason, valid curve trades are appended
to the trade fact table (partitioned by year-month), and of the four keyed state
tables (price state, progress state, price cache, progress cache) the parts
with keys of the batch are merged and replaced.  Every write of a batch is keyed by the
batch id, so a batch replayed after a failure rewrites the same files and the
final state does not depend on how the input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake import sinks
from dexlake.operators import envelopes as env
from dexlake.operators import pricing as pr
from dexlake.operators import state as st
from dexlake.operators.transactions import TRADE_COLUMNS
from dexlake.sources.tables import read_stream

PRICE_STATE_COLUMNS = [
    "mint", "bonding_curve", "last_signature", "price", "source", "direction", "decimals",
    "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
    "ts", "created_at", "updated_at", "updated_by",
]
PROGRESS_STATE_COLUMNS = [
    "bonding_curve", "mint", "last_signature", "decimals", "virtual_sol_reserves", "virtual_token_reserves",
    "real_sol_reserves", "real_token_reserves", "progress_bps", "progress_pct", "price_lamports",
    "market_cap_lamports", "is_migrated", "is_pre_migration", "is_tradeable", "created_at", "updated_at", "updated_by",
]
PROGRESS_CACHE_COLUMNS = [
    "mint", "bonding_curve", "progress_bps", "progress_pct", "is_migrated", "is_pre_migration", "is_tradeable",
    "price_lamports", "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
    "last_trade_slot", "last_update_ts", "created_at", "updated_at", "updated_by",
]


def trade_fact(events: DataFrame) -> DataFrame:
    """Trade fact rows of valid trade events: the 33 fields, ts cut to milliseconds, and the message id."""
    cols = [F.date_trunc("millisecond", F.col("ts")).alias("ts") if c == "ts" else F.col(c) for c in TRADE_COLUMNS]
    return events.select(*cols, "msg_id")


def price_state(priced: DataFrame) -> DataFrame:
    return st.latest_prices(priced).select(*PRICE_STATE_COLUMNS)


def progress_state(priced: DataFrame) -> DataFrame:
    return st.latest_progress(priced).select(*PROGRESS_STATE_COLUMNS)


def progress_cache(priced: DataFrame) -> DataFrame:
    return st.progress_cache_rows(priced).select(*PROGRESS_CACHE_COLUMNS)


# Each state table and its key.
STATE_KEYS = {"price_state": "mint", "progress_state": "bonding_curve", "progress_cache": "mint", "price_cache": "mint"}


def state_tables(spark: SparkSession, out: str) -> dict[str, sinks.KeyedState]:
    return {name: sinks.KeyedState(spark, f"{out}/{name}", sinks.hashed(key)) for name, key in STATE_KEYS.items()}


def process_batch(parsed: DataFrame, batch_id: int, out: str, states: dict[str, sinks.KeyedState]) -> None:
    """Write every output of one micro-batch of parsed messages under ``out``."""
    parsed.persist()
    try:
        sinks.write_quarantine(env.quarantine(parsed), f"{out}/quarantine", batch_id)
        valid = parsed.where(F.col("reason").isNull() & (F.col("event_type") == "PF_CH_TRADE_OCCURRED"))
        events = valid.select("msg_id", "partition", "offset", "ingest_ts", "trade.*")
        sinks.write_trades(trade_fact(events), f"{out}/trades/batch={batch_id}", "overwrite")
        priced = pr.with_trade_pricing(events)
        prices = price_state(priced)
        incoming = {"price_state": prices, "progress_state": progress_state(priced), "progress_cache": progress_cache(priced)}
        for name, rows in incoming.items():
            key = STATE_KEYS[name]
            states[name].merge(rows, lambda a, b, key=key: st.merge_last_wins(a, b, key), batch_id)
        cached = st.merge_price_cache(empty_price_cache(prices), prices)
        states["price_cache"].merge(cached, st.merge_price_cache, batch_id)
    finally:
        parsed.unpersist()


def empty_price_cache(prices: DataFrame) -> DataFrame:
    columns = [F.col(c) if c in prices.columns else F.lit(None).cast("string").alias(c) for c in st.PRICE_CACHE_COLUMNS]
    return prices.limit(0).select(*columns)


def start_trade_stream(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    cached_prices: DataFrame | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the processor over a stream of messages; returns the StreamingQuery.

    ``source`` is a folder of ``bus_messages`` Parquet files or a stream of that
    shape, such as :func:`dexlake.sources.tables.read_topics` gives.
    ``cached_prices`` fills the price cache where it has no version yet.
    ``checkpoint`` defaults to ``<spark.checkpoint.dir>/trade_stream``.  With
    ``available_now`` the query drains what is there and stops.
    """
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/trade_stream"
    msgs = read_stream(spark, source, "bus_messages", files_per_trigger) if isinstance(source, str) else source
    parsed = env.parse_messages(msgs)
    out = out.rstrip("/")
    states = state_tables(spark, out)
    if cached_prices is not None and states["price_cache"].read() is None:
        states["price_cache"].merge(cached_prices.select(*st.PRICE_CACHE_COLUMNS), st.merge_price_cache, -1)
    writer = parsed.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, out, states)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_outputs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The processor's tables: trade fact, quarantine and the newest version of each state table."""
    out = out.rstrip("/")
    tables = {
        "trades": spark.read.parquet(f"{out}/trades").drop("batch", "yyyymm"),
        "quarantine": spark.read.parquet(f"{out}/quarantine").drop("batch"),
    }
    return tables | {name: state.read() for name, state in state_tables(spark, out).items()}
