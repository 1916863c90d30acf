"""The client price feed as a stream: lookup requests and price messages meet by token.

Requests and messages arrive in any order, so each token keeps its latest events
until the watermark has passed them, then replays them in order of time.  What
stays in the state is the set of clients that follow the token.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from dexlake import sinks
from dexlake.sources.tables import read_stream
from dexlake.streaming import feeds
from dexlake.streaming.stateful import start_stateful

# How far behind the latest request or message others may arrive.
LATE = "10 minutes"
EVENT = "at bigint, client string, msg_id bigint, price bigint, ts timestamp"
UPDATES = "msg_id bigint, mint string, channel string, price bigint, followers bigint, ts timestamp"


def feed_events(requests: DataFrame, msgs: DataFrame, tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """Follows (with ``client``) and price updates (with ``msg_id``) of each token, ``arrived`` and in microseconds ``at``."""
    addresses = feeds.token_addresses(tokens, pools)
    asked = feeds.price_subscriptions(requests).withColumnRenamed("mint", "address")
    follows = asked.join(addresses.select("address", "mint").distinct(), "address").select(
        "mint", F.col("received_ts").alias("arrived"), F.col("channel").alias("client")
    )
    updates = feeds.priced_updates(msgs, tokens, addresses).where("price is not null").withColumnRenamed("ingest_ts", "arrived")
    return follows.unionByName(updates, allowMissingColumns=True).withColumn("at", F.unix_micros("arrived"))


# Ship the processor with the stream, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FollowedPrices(StatefulProcessor):
    """Publishes the updates of one token with the number of clients that follow it by then."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", EVENT)
        self.clients = handle.getMapState("clients", "client string", "since bigint")
        self.followers = handle.getValueState("followers", "number bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        due = set()
        for row in rows:
            self.waiting.appendValue((row["at"], row["client"], row["msg_id"], row["price"], row["ts"]))
            due.add(-(-row["at"] // 1000))
        for moment in due:
            self.handle.registerTimer(moment)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        passed = expiredTimerInfo.getExpiryTimeInMs() * 1000
        events = [tuple(e) for e in self.waiting.get()]
        later = [e for e in events if e[0] > passed]
        self.waiting.put(later) if later else self.waiting.clear()
        before = self.followers.get()
        number = before[0] if before else 0
        # A client that asks at the very moment of an update gets it.
        for at, client, msg_id, price, ts in sorted((e for e in events if e[0] <= passed), key=lambda e: (e[0], e[2] is not None)):
            if msg_id is None:
                if not self.clients.containsKey((client,)):
                    self.clients.updateValue((client,), (at,))
                    number += 1
            elif number:
                yield Row(msg_id=msg_id, mint=key[0], channel=f"ws:{key[0]}", price=price, followers=number, ts=ts)
        self.followers.update((number,))


def start_price_feed(
    spark: SparkSession,
    requests: str | DataFrame,
    msgs: str | DataFrame,
    tokens: DataFrame,
    pools: DataFrame,
    out: str,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish price updates of followed tokens to ``out`` as Parquet; returns the StreamingQuery.

    ``requests`` and ``msgs`` are folders of ``lookup_requests`` and
    ``bus_messages`` Parquet files or streams of that shape; ``tokens`` and
    ``pools`` are the stored catalogues.  An update is published once both
    inputs have moved on by ``LATE``.  ``checkpoint`` defaults to
    ``<spark.checkpoint.dir>/price_feed``.
    """
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/price_feed"
    if isinstance(requests, str):
        requests = read_stream(spark, requests, "lookup_requests", files_per_trigger)
    if isinstance(msgs, str):
        msgs = read_stream(spark, msgs, "bus_messages", files_per_trigger)
    events = feed_events(requests.withWatermark("received_ts", LATE), msgs.withWatermark("ingest_ts", LATE), tokens, pools)
    updates = events.groupBy("mint").transformWithState(FollowedPrices(), UPDATES, "Append", "EventTime")
    writer = updates.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_stateful(spark, writer)
