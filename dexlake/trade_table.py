"""The stored trade table: appended in many writes, compacted and repaired by whole months.

Each write has a folder of its own and counts once it is complete:

    <path>/write=000000007/yyyymm=202603/...             rows added
    <path>/write=000000008-months-202603/yyyymm=202603/  all rows of the month, in place of earlier writes

Readers take the newest complete replacement of each month and what was added
after it, so they see a month either before or after it was compacted, and a
write that was cut short is as if it had never begun.  One job writes at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake import sinks
from dexlake.functions.binary import U64
from dexlake.operators.analytics import yyyymm
from dexlake.operators.transactions import TRADE_COLUMNS

# Columns that aren't unsigned 64-bit numbers.
TYPES = dict.fromkeys(
    ["signature", "blockhash", "signer", "fee_payer", "user", "creator", "fee_recipient", "mint", "bonding_curve", "ix_name"], "string"
) | {"is_pump_pool": "boolean", "is_buy": "boolean", "track_volume": "boolean", "decimals": "smallint", "last_update_timestamp": "bigint", "ts": "timestamp"}
SCHEMA = ", ".join(f"`{c}` {TYPES.get(c, U64)}" for c in TRADE_COLUMNS) + ", yyyymm int"

ORDER = ["yyyymm", "mint", "bonding_curve", "ts"]
FILE_BYTES = 256 << 20
# Slots in a part of the table of signatures: about two days.
EPOCH = 432_000
# Slots in a range that a reconciliation reports.
RANGE = 10_000


class Piece(NamedTuple):
    """The rows of one write in one month."""

    number: int
    month: int
    path: str


class TradeTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.signatures, self.rejects = f"{self.path}_signatures", f"{self.path}_rejects"

    # ------------------------------------------------------------------ pieces

    def _found(self, pattern: str) -> list[str]:
        return sinks.matching(self.spark, f"{self.path}/{pattern}")

    def pieces(self) -> list[Piece]:
        """What a reader has to take, by month and write."""
        replaced: dict[int, int] = {}
        complete = {path.split("/")[-2] for path in self._found("write=*/_SUCCESS")}
        for name in complete:
            number, *months = name.removeprefix("write=").split("-months-")
            for month in months[0].split("-") if months else []:
                replaced[int(month)] = max(replaced.get(int(month), 0), int(number))
        out = []
        for path in self._found("write=*/yyyymm=*"):
            name, month = path.split("/")[-2:]
            piece = Piece(int(name[6:15]), int(month.removeprefix("yyyymm=")), path)
            if name in complete and piece.number >= replaced.get(piece.month, 0):
                out.append(piece)
        return sorted(out)

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The 33 trade columns and ``yyyymm``, of some or all months."""
        paths = [p.path for p in self.pieces() if months is None or p.month in months]
        if not paths:
            return self.spark.createDataFrame([], SCHEMA)
        stored = self.spark.read.schema(SCHEMA).option("basePath", self.path).parquet(*paths)
        return stored.select(*TRADE_COLUMNS, "yyyymm")

    def _write(self, rows: DataFrame, months: list[int] | None = None) -> None:
        number = 1 + max((int(path.split("/")[-1][6:15]) for path in self._found("write=*")), default=0)
        name = f"write={number:09}" + ("-months-" + "-".join(map(str, months)) if months else "")
        rows.sortWithinPartitions(*ORDER).write.partitionBy("yyyymm").parquet(f"{self.path}/{name}")

    def append(self, trades: DataFrame) -> None:
        """Add rows, each task's sorted by mint, curve and time in a file for each month."""
        self._write(trades.select(*TRADE_COLUMNS, yyyymm(F.col("ts")).alias("yyyymm")))

    def replace(self, months: list[int], trades: DataFrame) -> None:
        """Put ``trades`` in place of all rows of ``months``, in few files, each with its own range of mints."""
        size = sum(sinks.size_of(self.spark, p.path) for p in self.pieces() if p.month in months)
        rows = trades.select(*TRADE_COLUMNS, yyyymm(F.col("ts")).alias("yyyymm"))
        self._write(rows.repartitionByRange(max(1, math.ceil(size / FILE_BYTES)), *ORDER), sorted(months))

    def compact(self) -> list[int]:
        """Merge the files of each month that was written more than once; returns these months.

        Files of earlier writes stay where they are for readers that have begun.
        """
        found = [p.month for p in self.pieces()]
        months = sorted({m for m in found if found.count(m) > 1})
        if months:
            self.replace(months, self.read(months))
        return months

    # ------------------------------------------------------------------ ingest

    def _index(self) -> None:
        """Keep digests of all stored signatures, by slot; writes that lack them are caught up on."""
        complete = {p.split("/")[-2] for p in self._found("write=*/_SUCCESS")}
        done = {p.split("/")[-2] for p in sinks.matching(self.spark, f"{self.signatures}/write=*/_SUCCESS")}
        for name in sorted(complete - done):
            rows = self.spark.read.schema(SCHEMA).parquet(f"{self.path}/{name}").select(*_identity())
            if "-months-" in name:
                rows = self._unknown(rows)
            rows.write.mode("overwrite").partitionBy("epoch").parquet(f"{self.signatures}/{name}")

    def _unknown(self, rows: DataFrame) -> DataFrame:
        """Rows with ``epoch`` and ``digest`` whose signature isn't stored.

        All copies of a transaction name its slot, so only the epochs at hand
        can hold them, whenever a copy arrives.
        """
        epochs = [r[0] for r in rows.select("epoch").distinct().collect()]  # one number for two days
        parts = sinks.matching(self.spark, f"{self.signatures}/write=*/epoch=*")
        wanted = [p for p in parts if int(p.split("=")[-1]) in set(epochs)]
        if not wanted:
            return rows
        return rows.join(self.spark.read.schema("digest binary").parquet(*wanted), "digest", "left_anti")

    def ingest(self, decoded: DataFrame) -> None:
        """Append the trades that the table lacks; keep the rejected ones in ``<path>_rejects``.

        ``decoded`` holds one row per signature with a ``reason``, null for a
        complete trade.  It is landed once and split from there.  A run that was
        cut short can be repeated: both tables take only signatures they lack.
        """
        staging = f"{self.path}_staging/{uuid.uuid4().hex}"
        decoded.write.parquet(staging)
        landed = self.spark.read.schema(decoded.schema).parquet(staging)
        self._index()
        trades = self._unknown(landed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS, *_identity()))
        if not trades.isEmpty():
            self.append(trades)
            self._index()
        refused = landed.where(F.col("reason").isNotNull()).select("signature_raw", "signature", "reason", "ts")
        sinks.write_quarantine(sinks.new_rows(self.spark, refused, self.rejects, "signature_raw"), self.rejects)
        sinks.delete(self.spark, staging)

    # ------------------------------------------------------------------ reconciliation

    def reconcile(self, archive: DataFrame, decode: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compare the table with the trades of ``archive``, repair it, and report the slot ranges that differed.

        Each side is reduced to a count and a digest for each range of slots.
        Only ranges whose digests differ are decoded again and compared trade by
        trade, and only the months that hold their trades are written again.
        """
        report = sinks.new_table_path(self.spark, "reconciliation")
        stored = self.read()
        both = _range_digests(decode(archive), "archived").join(_range_digests(stored, "stored"), "range", "full")
        same = F.col("archived_digest").eqNullSafe(F.col("stored_digest")) & F.col("archived").eqNullSafe(F.col("stored"))
        both.where(~same).select("range", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("archived", "stored")]).write.parquet(f"{report}/ranges")
        ranges = self.spark.read.parquet(f"{report}/ranges")

        def within(rows: DataFrame, how: str = "left_semi") -> DataFrame:
            return rows.withColumn("range", _range()).join(ranges, "range", how)

        decode(within(archive).drop("range")).select(*TRADE_COLUMNS).write.parquet(f"{report}/trades")
        right = self.spark.read.parquet(f"{report}/trades").withColumn("range", _range())
        a = right.select("signature", F.col("range").alias("a_range"), _digest().alias("a"))
        b = within(stored).select("signature", F.col("range").alias("b_range"), _digest().alias("b"))
        kinds = {"missing": F.col("b").isNull(), "surplus": F.col("a").isNull(), "changed": F.col("a") != F.col("b")}
        counts = a.join(b, "signature", "full").groupBy(F.coalesce("a_range", "b_range").alias("range")).agg(
            *[F.count_if(test).alias(name) for name, test in kinds.items()]
        )
        out = ranges.join(counts, "range", "left").select(
            (F.col("range") * RANGE).cast(U64).alias("range_start"), "archived", "stored", *[F.coalesce(c, F.lit(0)).alias(c) for c in kinds]
        )
        out.write.parquet(f"{report}/report")
        months = within(stored).select("yyyymm").union(right.select(yyyymm(F.col("ts")))).distinct()
        if months := [r[0] for r in months.collect()]:
            kept = within(self.read(months), "left_anti").select(*TRADE_COLUMNS)
            self.replace(months, kept.unionByName(right.select(*TRADE_COLUMNS)))
        return self.spark.read.schema(out.schema).parquet(f"{report}/report")


def _identity() -> list[Column]:
    return [F.floor(F.col("slot") / EPOCH).cast("int").alias("epoch"), F.unhex(F.md5(F.col("signature").cast("binary"))).alias("digest")]


def _range() -> Column:
    return F.floor(F.col("slot") / RANGE).cast("bigint")


def _digest() -> Column:
    # A flag for each null keeps rows apart that have the same values in different columns.
    return F.xxhash64(*TRADE_COLUMNS, *[F.col(c).isNull() for c in TRADE_COLUMNS])


def _range_digests(trades: DataFrame, name: str) -> DataFrame:
    """Trades in each range of slots, and a digest that doesn't depend on their order."""
    total = F.sum(_digest().cast("decimal(20,0)"))
    return trades.groupBy(_range().alias("range")).agg(F.count("*").alias(name), total.alias(f"{name}_digest"))
