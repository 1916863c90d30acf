"""Explicit schemas and readers for the landed input tables.

Tables are never read with schema inference: each has a fixed ``StructType``
so a drifted file fails at read time instead of silently changing types, and
Parquet column pruning and filter pushdown work from the first projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ix = T.StructType([T.StructField("program_id_index", T.IntegerType()), T.StructField("data", T.BinaryType())])
_tb = T.StructType(
    [
        T.StructField("account_index", T.IntegerType()),
        T.StructField("mint", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
    ]
)
_inner = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("instructions", T.ArrayType(_ix))])


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, B, TS, BIN = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.BinaryType()

SCHEMAS: dict[str, T.StructType] = {
    "raw_tx": _s(
        ("signature", BIN), ("slot", L), ("block_time", L), ("is_vote", B), ("is_failed", B),
        ("recent_blockhash", BIN), ("account_keys", T.ArrayType(BIN)), ("instructions", T.ArrayType(_ix)),
        ("fee", L), ("pre_balances", T.ArrayType(L)), ("post_balances", T.ArrayType(L)),
        ("pre_token_balances", T.ArrayType(_tb)), ("post_token_balances", T.ArrayType(_tb)),
        ("inner_instructions", T.ArrayType(_inner)), ("log_messages", T.ArrayType(S)),
        ("topic_partition", I), ("topic_offset", L), ("received_ts", TS),
    ),
    "account_snapshots": _s(
        ("pubkey", S), ("owner", S), ("data", BIN), ("lamports", L), ("slot", L), ("write_version", L), ("ingest_ts", TS),
    ),
    "bus_messages": _s(
        ("msg_id", L), ("topic", S), ("partition", I), ("offset", L), ("msg_key", S), ("value", S), ("ingest_ts", TS),
    ),
    "lookup_requests": _s(("req_offset", L), ("payload", S), ("received_ts", TS)),
    "subscription_msgs": _s(("sub_offset", L), ("value", S), ("ingest_ts", TS)),
    "token_catalog": _s(
        ("mint", S), ("bonding_curve", S), ("name", S), ("symbol", S), ("uri", S), ("decimals", T.ShortType()),
        ("creator", S), ("platform", S), ("status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "pool_catalog": _s(
        ("pool", S), ("mint", S), ("quote_mint", S), ("platform", S), ("pool_state", S), ("created_at", TS),
    ),
    "metadata_docs": _s(("uri", S), ("fetched_at", TS), ("http_status", I), ("body", S)),
    "onchain_metadata": _s(
        ("mint", S), ("standard", S), ("name", S), ("symbol", S), ("uri", S), ("update_authority", S), ("slot", L),
    ),
    "cached_prices": _s(
        ("mint", S), ("bonding_curve", S), ("name", S), ("symbol", S), ("price", L), ("source", S), ("direction", S),
        ("decimals", T.ShortType()), ("virtual_token_reserves", L), ("virtual_sol_reserves", L),
        ("real_token_reserves", L), ("real_sol_reserves", L), ("uri", S), ("description", S), ("twitter", S),
        ("telegram", S), ("website", S), ("image", S), ("ts", TS), ("created_at", TS), ("updated_at", TS),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table as a pattern: a stream reads one file only where a pattern names it."""
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream (file source).

    ``files_per_trigger`` bounds each micro-batch, the analogue of a bounded
    consumer channel.  A broker source is plugged in with :func:`read_topics`.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def message_id(topics: list[str]) -> Column:
    """A number for each message that follows its offset and is unique over 256 topics of 65,536 partitions."""
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    return F.shiftleft("offset", 24).bitwiseOR(F.shiftleft(place, 16)).bitwiseOR(F.col("partition").cast("bigint"))


def read_topics(spark: SparkSession, servers: str, topics: list[str], max_offsets: int | None = None) -> DataFrame:
    """Broker source shaped like ``bus_messages`` (needs the Kafka connector on the classpath).

    ``msg_id`` gives arrivals at the same moment a fixed order.  New topics go
    to the end of ``topics``, so that earlier ones keep their numbers.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    raw = reader.load()
    return raw.select(
        message_id(topics).alias("msg_id"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )
