"""The stored trade table: each signature once, compaction, interrupted writes and repair."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dexlake.operators import transactions as tx
from dexlake.operators.transactions import TRADE_COLUMNS
from dexlake.plans import queries as jobs
from dexlake.programs import Programs
from dexlake.sources.tables import read_table
from dexlake.trade_table import SCHEMA, TradeTable
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def trades(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trades"))
    jobs.ingest_raw_trades(spark, sf001).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored(table) -> list:
    return spark_rows(table.read().select(*TRADE_COLUMNS))


def test_copy_in_a_later_month_adds_no_row(spark, sf001, tmp_path):
    raw, programs = read_table(spark, sf001, "raw_tx"), Programs.of(spark)
    table = TradeTable(spark, str(tmp_path / "trades"))
    table.ingest(tx.canonical_trades_with_reason(raw, programs))
    before = stored(table)
    again = raw.withColumn("received_ts", F.col("received_ts") + F.expr("interval 70 days")).withColumn("topic_offset", F.col("topic_offset") + 10**9)
    table.ingest(tx.canonical_trades_with_reason(again, programs))
    assert stored(table) == before and len(before) > 0


def test_compaction(spark, trades, tmp_path):
    table = TradeTable(spark, str(tmp_path / "trades"))
    table.append(trades.withColumn("ts", F.col("ts") + F.expr("interval 40 days")).where("slot % 10 = 3"))
    for i in range(10):
        table.append(trades.where(F.col("slot") % 10 == i))
    before, files = stored(table), len(table.read().inputFiles())
    reader = table.read()
    months = table.compact()
    assert len(months) >= 1 and stored(table) == before and spark_rows(reader.select(*TRADE_COLUMNS)) == before
    assert len(table.read().inputFiles()) <= len({p.month for p in table.pieces()}) < files / 3
    assert table.compact() == [] and stored(table) == before
    newest = table.pieces()[-1]
    rows = [tuple(r) for r in spark.read.parquet(newest.path).coalesce(1).select("mint", "bonding_curve", "ts").collect()]
    assert rows == sorted(rows)
    more = trades.limit(3).withColumn("signature", F.concat("signature", F.lit("-new")))
    table.append(more)
    assert len(stored(table)) == len(before) + 3
    table.compact()
    assert len(stored(table)) == len(before) + 3


def test_interrupted_writes_dont_count(spark, trades, tmp_path):
    table = TradeTable(spark, str(tmp_path / "trades"))
    assert table.read().count() == 0 and table.compact() == []
    table.append(trades.where("slot % 2 = 0"))
    table.append(trades.where("slot % 2 = 1"))
    before = stored(table)
    table.compact()
    merged = [name for name in os.listdir(table.path) if "-months-" in name]
    os.remove(f"{table.path}/{merged[0]}/_SUCCESS")
    assert stored(table) == before
    assert table.compact() and stored(table) == before


def test_repair(spark, sf001, trades, tmp_path):
    raw, programs = read_table(spark, sf001, "raw_tx"), Programs.of(spark)
    gone, altered, doubled = [r["signature"] for r in trades.orderBy("slot", "signature").limit(3).collect()]
    decoded = []

    def decode(rows):
        decoded.append(rows)
        return tx.canonical_trades(rows, programs)

    table = TradeTable(spark, str(tmp_path / "trades"))
    wrong = trades.where(F.col("signature") != gone).withColumn("user", F.when(F.col("signature") == altered, None).otherwise(F.col("user")))
    table.append(wrong.unionByName(trades.where(F.col("signature") == doubled).withColumn("signature", F.lit("made up"))))
    report = table.reconcile(raw, decode).collect()
    assert [sum(r[c] for r in report) for c in ("missing", "surplus", "changed")] == [1, 1, 1]
    assert all(r["stored"] == r["archived"] - r["missing"] + r["surplus"] for r in report)
    # Only the ranges that differ were decoded a second time.
    assert decoded[1].count() < decoded[0].count() / 2
    assert stored(table) == spark_rows(trades.select(*TRADE_COLUMNS))
    pieces = table.pieces()
    assert table.reconcile(raw, decode).count() == 0 and table.pieces() == pieces


def test_schema(spark, trades):
    made_up = spark.createDataFrame([], SCHEMA)
    assert [(f.name, f.dataType) for f in made_up.drop("yyyymm").schema] == [(f.name, f.dataType) for f in trades.select(*TRADE_COLUMNS).schema]
