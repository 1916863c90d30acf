"""Settings of streams that keep their own state by key."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Parts of a stream's state; fixed for the life of a checkpoint.
STATE_PARTS = 16

SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.shuffle.partitions": str(STATE_PARTS),
}


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with the state store that keyed state needs; the session's own settings stay as they were.

    A stream takes over the settings in force when it starts.
    """
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
