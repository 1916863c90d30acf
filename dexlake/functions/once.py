"""Columns that are computed once per row, however many later expressions read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the given columns, each computed a single time per row.

    The optimizer merges neighbouring projections and filters by putting a
    column's expression in place of its name, so a costly one would run again
    for every field read from it.  It never does so across a generator; this one
    yields exactly one row.  Columns given together can't read one another.
    """
    kept = [F.col(c) for c in df.columns if c not in columns]
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.explode(F.array(values)).alias("_once")).select(*kept, *[F.col("_once")[n].alias(n) for n in columns])
