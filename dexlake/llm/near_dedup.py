"""Near-duplicate documents by MinHash bands, confirmed on full shingle sets.

Documents with equal shingle sets become one class first.  Universal hash
minima of each class, cut into bands, name its candidates.  Every band bucket
compares its members with one pivot, which settles most buckets.  Where members
still lie in different components, the bucket is compared whole, in blocks that
return only the links which join its sets.  So no table of pairs arises, and no
link that the bands show is lost.  Links are confirmed on the full sets, and
components follow from the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.components import connected_components
from dexlake.llm.scratch import Scratch
from dexlake.llm.shingles import WordHashes, mix, shingle_set

# Share of pairs just similar enough that no band may show, and minima of a set, at most, that reach it.
MISSED, MINIMA = 1e-6, 180
# Most sets, and shingles in all, that a block of a bucket holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 500_000


def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and of minima in each, that miss a pair sharing ``percent`` hundredths once in a million.

    More minima a band mean fewer chance candidates, so it is the most that ``MINIMA`` allows.
    """
    similarity = min(percent, 99) / 100
    choices = [(math.ceil(math.log(MISSED) / math.log1p(-(similarity**rows))), rows) for rows in range(1, 21)]
    return max((c for c in choices if c[0] * c[1] <= MINIMA), key=lambda c: c[1], default=choices[0])


def hash_family(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` universal hash functions."""
    draw = np.random.default_rng(seed).integers(0, 2**63, (2, count), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band from the minima of ``bands * rows`` universal hashes of a set."""
    a, b = hash_family(bands * rows)
    minima = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048]
        np.minimum(minima, (a[:, None] * part + b[:, None]).min(axis=1), out=minima)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys + minima[i::rows])
    return keys.view(np.int64)


def _signatures(bands: int, rows: int):
    """Size, class and band keys of each document's shingle set."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        words = WordHashes()
        for batch in batches:
            ids, sizes, classes, keys = batch.column(0), [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                classes.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(band_keys(s, bands, rows) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"],
            )

    return signatures


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of intersection and union of the two sets of each pair."""
    for batch in batches:
        shared, total = [], []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            n = int(np.count_nonzero(both[1:] == both[:-1]))
            shared.append(n)
            total.append(len(both) - n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
            ["a", "b", "shared", "total"],
        )


def _links_within(percent: int):
    """Links that join the similar sets of one group, one fewer than the sets they join."""

    def links(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        tokens, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(sets)), sizes), seen[token] > 1
        owner, token = owner[common], (np.cumsum(seen > 1) - 1)[token[common]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(token[-1]) + 1 if len(token) else 0, 2048):
            part = slice(*np.searchsorted(token, [low, low + 2048]))
            holds = np.zeros((len(sets), 2048), np.float32)
            holds[owner[part], token[part] - low] = 1
            shared += holds @ holds.T
        above, below, free = [], [], np.ones(len(sets), bool)
        for root in range(len(sets)):
            reached = [root] if free[root] else []
            free[root] = False
            while reached:
                at = reached.pop()
                common = shared[at].astype(np.float64)
                new = np.flatnonzero((common * 100 >= (sizes[at] + sizes - common) * percent) & free)
                free[new] = False
                reached.extend(new)
                above.extend([ids[at]] * len(new))
                below.extend(ids[new])
        return pa.table({"a": pa.array(above, pa.int64()), "b": pa.array(below, pa.int64())})

    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of near-duplicates of every document.

    Returns ``doc_id, n_shingles, component_id, kept``.  Two documents are
    linked if their sets of five-word shingles share at least ``percent``
    hundredths of their union.  ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks the document that bears it.
    Documents without words (null, empty or blank text) are linked with
    nothing.  Rows that repeat a ``doc_id`` stay rows; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = tables.texts(docs)
    signed = scratch.save(
        texts.mapInArrow(
            _signatures(*banding(percent)), "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"
        ),
        "signed",
    )

    # One class per distinct shingle set, named by its smallest document.
    classes = scratch.save(
        signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands")),
        "classes",
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = scratch.save(members.join(pivots, "band").select("band", "pivot", "id"), "buckets")

    # Full sets of the documents that share a bucket with another.
    wanted = scratch.save(buckets.select("id").distinct(), "wanted")
    sets = scratch.save(
        texts.join(wanted, texts.doc_id == wanted.id, "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
            _sets, "id bigint, shingles binary"
        ),
        "sets",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = sets.selectExpr("id a", "shingles set_a"), sets.selectExpr("id b", "shingles set_b")
        overlaps = pairs.join(a, "a").join(b, "b").mapInArrow(
            _overlaps, "a bigint, b bigint, shared bigint, total bigint"
        )
        return overlaps.where(F.col("shared") * 100 >= F.col("total") * percent).select("a", "b")

    first = buckets.where("id > pivot").selectExpr("pivot a", "id b").distinct()
    links = scratch.save(confirmed(first), "links-pivots")

    # Buckets whose members lie in several components yet: compare all of them.
    label = connected_components(links, scratch, "by-pivots")
    placed = buckets.join(label, "id", "left").select("band", "id", F.coalesce("component", "id").alias("c"))
    placed = placed.join(signed.selectExpr("doc_id id", "n_shingles").dropDuplicates(["id"]), "id")
    open_buckets = placed.groupBy("band").agg(
        F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("n"), F.sum("n_shingles").alias("size")
    ).where("low < high and n > 2")
    # A bucket is cut into blocks, and each pair of blocks is a group of its own.
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES))
    placed = placed.join(open_buckets.select("band", blocks.alias("blocks")), "band")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    placed = scratch.save(
        placed.select("band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id"), "open"
    )
    found = placed.join(sets, "id").groupBy("band", "x", "y").applyInArrow(_links_within(percent), "a bigint, b bigint")
    links = scratch.save(links.union(found.distinct()), "links")

    label = connected_components(links, scratch)
    named = scratch.save(
        classes.select("same", "id").join(label, "id", "left").select("same", F.coalesce("component", "id").alias("c")),
        "named",
    )
    component = F.coalesce("c", "doc_id")
    return signed.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole document table."""
    return near_duplicates(tables.read(spark, root, "documents"))
