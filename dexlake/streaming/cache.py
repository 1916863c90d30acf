"""The token cache as a stream: lookup requests read it and fill it, and keys that nobody renews expire.

Each address text has its own state: under which kinds of key it was written,
when, and for which token.  A timer removes a key from the state once its time
is over, so the state holds the keys of the last ``KEY_TTL_SECONDS`` only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from dexlake import sinks
from dexlake.functions.text import identifier_classes, trim_space
from dexlake.operators import resolve as rs
from dexlake.sources.tables import read_stream
from dexlake.streaming.stateful import start_stateful

# How far behind the latest request others may arrive.
LATE = "10 minutes"
ANSWERS = "req_offset bigint, identifier string, status string, matched_kind string, mint string, age_seconds bigint"


def cache_events(requests: DataFrame, addresses: DataFrame) -> DataFrame:
    """What each request does to the cache: ``key, at`` in microseconds, ``req_offset``, and for a write ``kind`` and ``mint``.

    A well-formed request reads the key of its trimmed identifier.  One that
    resolves then writes the record's addresses; ``addresses`` tells which do.
    """
    asked = rs.parse_requests(requests).where("well_formed").withColumn("identifier", trim_space(F.col("raw_identifier")))
    is_address = identifier_classes(F.col("raw_identifier"))["address"].isNotNull()
    asked = asked.withColumn("address", F.when(is_address, F.col("identifier")))
    found = asked.join(addresses, "address", "left")
    nothing = F.lit(None).cast("string")
    read = F.struct(F.col("identifier").alias("key"), nothing.alias("kind"), nothing.alias("mint"))
    writes = [F.struct(F.col(kind).alias("key"), F.lit(kind).alias("kind"), F.col("mint").alias("mint")) for kind in rs.KEY_KINDS]
    events = found.select("req_offset", "received_ts", F.explode(F.array(read, *writes)).alias("_e"))
    return events.select("_e.key", "received_ts", F.unix_micros("received_ts").alias("at"), "req_offset", "_e.kind", "_e.mint").where(
        F.col("kind").isNull() | (F.col("key").isNotNull() & (F.col("key") != ""))
    )


# Ship the processor with the stream, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ExpiringKeys(StatefulProcessor):
    """Answers reads of one key text from its latest writes."""

    def __init__(self, seconds: int = rs.KEY_TTL_SECONDS):
        self.lifetime, self.kinds = seconds * 1_000_000, tuple(rs.KEY_KINDS)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.written = handle.getMapState("written", "kind string", "mint string, at bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        written = {kind[0]: tuple(value) for kind, value in self.written.iterator()}
        due = self._due(written)
        # A request reads before it writes.
        for row in sorted(rows, key=lambda r: (r["at"], r["req_offset"], r["kind"] is not None)):
            if row["kind"] is None:
                yield self._answer(key[0], row, written)
            else:
                written[row["kind"]] = row["mint"], row["at"]
        for kind, value in written.items():
            self.written.updateValue((kind,), value)
        self._wait(due, self._due(written))

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        left = {}
        for kind, value in list(self.written.iterator()):
            if self._due({kind: value}) <= now:
                self.written.removeKey(kind)
            else:
                left[kind] = value
        self._wait(None, self._due(left))
        return iter(())

    def _answer(self, identifier: str, row: Row, written: dict) -> Row:
        status, found, mint, age = "miss", None, None, None
        for kind in self.kinds:
            if kind in written and row["at"] < written[kind][1] + self.lifetime:
                mint, at = written[kind]
                status, found, age = "hit", kind, (row["at"] - at) // 1_000_000
                break
        return Row(req_offset=row["req_offset"], identifier=identifier, status=status, matched_kind=found, mint=mint, age_seconds=age)

    def _due(self, written: dict) -> int | None:
        """When the first of these keys expires, in milliseconds, rounded up."""
        first = min((at for _, at in written.values()), default=None)
        return None if first is None else -(-(first + self.lifetime) // 1000)

    def _wait(self, before: int | None, due: int | None) -> None:
        if before != due:
            if before is not None:
                self.handle.deleteTimer(before)
            if due is not None:
                self.handle.registerTimer(due)


def start_cache_stream(
    spark: SparkSession,
    source: str | DataFrame,
    addresses: DataFrame,
    out: str,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer requests from the cache, in ``out`` as Parquet; returns the StreamingQuery.

    ``source`` is a folder of ``lookup_requests`` Parquet files or a stream of
    that shape, in the order of arrival.  ``addresses`` has the columns of
    :func:`dexlake.operators.resolve.resolved_addresses` and is joined to each
    micro-batch, so it should be a stored table.  ``checkpoint`` defaults to
    ``<spark.checkpoint.dir>/cache_stream``.
    """
    checkpoint = checkpoint or f"{sinks.checkpoint_root(spark)}/cache_stream"
    requests = read_stream(spark, source, "lookup_requests", files_per_trigger) if isinstance(source, str) else source
    events = cache_events(requests.withWatermark("received_ts", LATE), addresses)
    answers = events.groupBy("key").transformWithState(ExpiringKeys(), ANSWERS, "Append", "EventTime")
    writer = answers.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_stateful(spark, writer)
