"""The text tables, reduced to the columns an operator uses.

Selecting by name first keeps clashing or surplus columns of an input away from
the columns that the operators add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id bigint, text string)`` of a document table."""
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
