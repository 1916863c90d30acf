"""Connected components of a link table by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so no neighbour list is ever held in
one place.  A large-star step links every larger neighbour of a node to the
node's smallest neighbour; a small-star step does the same for the smaller
ones.  Both keep the components and shorten the paths until every node hangs
directly below the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlake.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``(id, component)`` for every node that a row ``(a, b)`` of ``links`` names.

    ``component`` is the smallest id of the node's component.  Repeated links,
    either direction and self-links are fine; rows with a null end are ignored.
    An empty table gives an empty result.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = scratch.save(edges, f"{name}-0")
    state, step = _checksum(edges), 0
    while True:
        step += 1
        edges = scratch.save(_small_star(_large_star(edges)), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first())


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the smallest ``v`` of each ``u``, the node itself included.

    ``part`` only repeats a property of ``u``.  Joining on both columns makes
    Spark exchange both sides for the join, and such a join can be split where
    one node has very many links.
    """
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"), (F.col("u") % 2).alias("part"))
    return pairs.withColumn("part", F.col("u") % 2).join(smallest, ["u", "part"])


def _large_star(edges: DataFrame) -> DataFrame:
    pairs = edges.selectExpr("a u", "b v").union(edges.selectExpr("b u", "a v"))
    return _with_smallest(pairs).where("v > u").selectExpr("v a", "m b").where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_smallest(edges.selectExpr("a u", "b v"))
    return joined.selectExpr("v a", "m b").union(joined.selectExpr("u a", "m b")).where("a <> b").distinct()
