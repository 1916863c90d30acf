"""Mixing overlapping sources to target weights by a minimum-cost flow.

A document may belong to several sources.  Documents are summed up by their
set of sources, so the flow network has one node per set and one per source,
whatever the number of documents.  A set offers its words once at a low cost
and again at a higher one, so texts are repeated only where first copies don't
suffice.  Documents are then picked in seeded order until each set has given
each source its words.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.scratch import Scratch

# Copies of a document that the mix may hold.
COPIES = 2
# Each set of sources is dealt into so many groups of documents.
GROUPS = 512
# Weights of the sources in code point order, repeating, and the words to take in all.
WEIGHTS, SHARE = (5, 2, 1), 1.5

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weights: Iterable[float] = WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words, dealt by weight.

    Sources take the weights in code point order, a null source last.  No
    target exceeds ``COPIES`` times the source; the excess goes to the others by
    weight until none is above.
    """
    weights = list(weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left, free = {}, share * sum(sizes.values()), set(order)
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total >= COPIES * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: float(COPIES * sizes[s]) for s in full}
        free -= set(full)
        left -= sum(out[s] for s in full)
    return out


def route(supply: dict[tuple, int], quota: dict[str | None, float]) -> dict[tuple, dict[str | None, float]]:
    """Words that each set of sources gives to each of its sources.

    Every copy beyond the first costs more, whoever receives it, so shortest
    paths fill the quotas from first copies until no path is left, then from
    second ones, and so on.  A path may take words back from one source and
    make up for them from another set.
    """
    given: dict[tuple, dict] = {p: dict.fromkeys(p, 0.0) for p in supply}
    givers = defaultdict(list)
    for p in supply:
        for s in p:
            givers[s].append(p)
    need = {s: quota.get(s, 0.0) for s in givers}
    for _ in range(COPIES):
        for start, words in supply.items():
            while words > 1e-6:
                came: dict = {start: None}
                queue, end = deque([start]), start
                while queue and end is start:
                    p = queue.popleft()
                    for s in p:
                        if ("to", s) in came:
                            continue
                        came["to", s] = p
                        if need[s] > 1e-6:
                            end = s
                            break
                        for q in givers[s]:
                            if q not in came and given[q][s] > 1e-6:
                                came[q] = s
                                queue.append(q)
                if end is start:
                    break
                path, s = [], end
                while True:
                    p = came["to", s]
                    path.append((p, s))
                    if p == start:
                        break
                    s = came[p]
                back = [(path[i][0], path[i + 1][1]) for i in range(len(path) - 1)]
                amount = min([words, need[end], *(given[p][s] for p, s in back)])
                for p, s in path:
                    given[p][s] += amount
                for p, s in back:
                    given[p][s] -= amount
                need[end] -= amount
                words -= amount
    return given


def _deal(groups: list[tuple[int, int]], due: dict) -> tuple[list[tuple], int | None]:
    """Give whole groups to the sources that lack most; then the group to divide among what is still due."""
    taken, rest = [], []
    for group, words in groups:
        s = max(due, key=due.get)
        if words <= due[s] + 1e-6:
            due[s] -= words
            taken.append((group, s))
        else:
            rest.append((words, group))
    return taken, min(rest)[1] if rest else None


def mix(docs: DataFrame, quota: dict[str | None, float] | None = None, seed: int = 1) -> DataFrame:
    """Copies of each document that the mix holds, by source.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (array of the
    sources it belongs to); ``quota`` has the words to take for each source, by
    default ``targets`` of the sources' sizes.  Returns ``docs`` with
    ``copies``: a map from source, written as a JSON value, to the number of copies taken for it, empty where the mix leaves a document
    out.  No document gets more than ``COPIES`` copies; sources come as near
    their quota as whole documents allow.  Documents of size 0 or without
    sources are never taken.  Reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    spark = docs.sparkSession
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(GROUPS)).cast("int")
    rows = scratch.save(
        docs.withColumn("members", F.to_json(F.array_sort(F.array_distinct("sources"))))
        .withColumn("part", group)
        .withColumn("row", F.monotonically_increasing_id()),
        "rows",
    )
    sums = rows.where("size > 0").groupBy("members", "part").agg(F.sum("size").alias("words")).collect()
    parts: dict[tuple, list] = defaultdict(list)
    for members, part, words in sorted(map(tuple, sums)):
        if members and members != "[]":
            parts[tuple(json.loads(members))].append((part, words))
    supply = {p: sum(w for _, w in groups) for p, groups in parts.items()}
    if quota is None:
        sizes: dict = defaultdict(int)
        for p, words in supply.items():
            for s in p:
                sizes[s] += words
        quota = targets(sizes)

    whole, divided = [], []
    for p, given in route(supply, quota).items():
        members = json.dumps(list(p), ensure_ascii=False, separators=(",", ":"))
        due = dict(given)
        for copy in range(COPIES):
            taken, last = _deal(parts[p], due)
            whole += [(members, part, json.dumps(s, ensure_ascii=False)) for part, s in taken]
            if last is not None:
                shares = {json.dumps(s, ensure_ascii=False): w for s, w in due.items()}
                divided.append((members, last, copy, json.dumps(shares)))
                break

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        due = json.loads(group["due"].iloc[0])
        out, smallest = [], (float("inf"), None)
        for row, words in group.sort_values(["order", "row"])[["row", "size"]].itertuples(index=False):
            s = max(due, key=due.get)
            if words <= due[s]:
                due[s] -= words
                out.append((row, s))
            else:
                smallest = min(smallest, (words, row))
        s = max(due, key=due.get)
        if smallest[0] < 2 * due[s]:  # nearer to the quota with it than without
            out.append((smallest[1], s))
        return pd.DataFrame(out, columns=["row", "source"])

    given = spark.createDataFrame(whole, "members string, part int, source string")
    split = spark.createDataFrame(divided, "members string, part int, copy int, due string")
    narrow = rows.where("size > 0").select("row", "size", "members", "part", F.xxhash64(F.lit(seed + 1), "doc_id").alias("order"))
    picked = narrow.join(given, ["members", "part"]).select("row", "source").unionByName(
        narrow.join(split, ["members", "part"]).groupBy("members", "copy").applyInPandas(divide, "row bigint, source string")
    )
    counts = picked.groupBy("row", "source").count()
    copies = counts.groupBy("row").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source", F.col("count").cast("int"))))).alias("copies")
    )
    none = F.create_map().cast("map<string,int>")
    return rows.join(copies, "row", "left").select(*docs.columns, F.coalesce("copies", none).alias("copies"))


def sized(docs: DataFrame, *carried: str) -> DataFrame:
    """``docs`` with the word count ``size`` of the text, its one source as ``sources``, and the ``carried`` columns."""
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.array("source").alias("sources"),
        *carried,
    )


def total_copies() -> Column:
    return F.aggregate(F.map_values("copies"), F.lit(0), lambda a, b: a + b)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    scratch = Scratch(spark, "mix-plan")
    docs = scratch.save(sized(tables.read(spark, root, "documents")), "sized")
    sizes = {s: n for s, n in docs.groupBy("source").agg(F.sum("size")).collect()}
    quota = targets(sizes)
    known = spark.createDataFrame([(s, n, quota[s]) for s, n in sizes.items()], "name string, source_size long, target double")
    mixed = mix(docs, quota)
    return mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * total_copies()).alias("taken")
    )
