"""Byte strings that documents repeat from earlier ones, by suffixes grouped on a hash of their beginning.

Sorting the suffixes at every byte would take many times the size of the
corpus.  Of every ``LENGTH`` bytes in a row, at least one short gram is an
anchor, chosen by its content alone, so equal strings have equal anchors:

1. Anchors whose gram no other document has can't lie in a repeated string.
2. The suffixes at the remaining anchors, each with some bytes before it, are
   dealt into ranges by the hash of their first bytes, with splitters from a
   quantile sketch, and sorted in place.  Suffixes that begin alike are
   neighbours and never lie in two ranges.
3. Going through them by document, each string of ``LENGTH`` bytes around an
   anchor is looked up among those of smaller documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.scratch import Scratch
from dexlake.llm.shingles import ODD, mix

LENGTH, GRAM = 50, 19
# Grams in a string of LENGTH bytes; a power of two, which the sliding minimum needs.
PLACES = LENGTH - GRAM + 1
BEFORE = PLACES - 1
# Ranges that the suffixes are dealt into.
RANGES = 1000
WIDTH = BEFORE + LENGTH


def _numbers(data: bytes, offset: int, count: int, step: int = 1) -> np.ndarray:
    """Eight bytes as a number, ``count`` times, ``step`` bytes apart."""
    return np.ndarray((count,), "<u8", data, offset, (step,))


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``PLACES`` values in a row."""
    width = 1
    while width < PLACES:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of a text and the hashes of their grams."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    count = len(data) - GRAM + 1
    grams = mix(_numbers(data, 0, count) * ODD[0] + _numbers(data, 8, count) * ODD[1])
    grams = mix(grams + _numbers(data, GRAM - 8, count) * ODD[2])
    border = np.zeros(BEFORE, np.uint64)
    least = np.concatenate([border, _sliding(grams, np.minimum), border])
    at = np.flatnonzero(_sliding(least, np.maximum) == grams)
    return at, grams[at]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(anchors((t.as_py() or "").encode("utf-8", "surrogatepass"))[1]) for t in batch.column(1)]
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "gram"])


def _suffixes(batches: Iterator[pa.RecordBatch], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each anchor that other documents share: its range, its gram and the bytes around it."""
    names = ["part", "gram", "doc_id", "row", "at", "size", "around"]
    for batch in batches:
        for row, doc, text, shared in zip(*batch.columns, strict=True):
            data = text.as_py().encode("utf-8", "surrogatepass")
            at, grams = anchors(data)
            some = np.isin(grams.view(np.int64), shared.values.to_numpy())
            at, grams = at[some], grams[some].view(np.int64)
            padded = bytes(BEFORE) + data + bytes(LENGTH)
            around = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, np.uint8), WIDTH)[at]
            part = np.searchsorted(splitters, grams, side="right")
            same = np.ones(len(at), np.int64)
            numbers = map(pa.array, (part, grams, same * doc.as_py(), same * row.as_py(), at, same * len(data)))
            fixed = pa.Array.from_buffers(pa.binary(WIDTH), len(at), [None, pa.py_buffer(around.tobytes())])
            yield pa.RecordBatch.from_arrays([*numbers, fixed.cast(pa.binary())], names)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with the strings around them that a smaller document has, as a bit for each start.

    Rows come sorted by gram and document.  Of the last gram, one row for each
    distinct surrounding is carried over to the next batch.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, doc, at, size = (batch.column(c).to_numpy() for c in ("gram", "doc_id", "at", "size"))
        around = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint8).reshape(-1, WIDTH)
        new = [gram, doc, at, size, around]
        both = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        gram, doc, at, size, around = both
        data, n = around.tobytes(), len(gram)
        bits = np.zeros(n, np.int64)
        for back in range(PLACES):
            string = gram.view(np.uint64)
            for part in (*range(0, LENGTH - 8, 8), LENGTH - 8):
                string = mix(string + _numbers(data, BEFORE - back + part, n, WIDTH) * ODD[0])
            inside = np.flatnonzero((at >= back) & (at - back + LENGTH <= size))
            order = inside[np.argsort(string[inside], kind="stable")]
            if len(order):
                first = np.flatnonzero(np.concatenate([[True], string[order][1:] != string[order][:-1]]))
                least = np.repeat(np.minimum.reduceat(doc[order], first), np.diff([*first, len(order)]))
                bits[order[least < doc[order]]] |= 1 << back
        last = np.flatnonzero(gram == gram[-1])
        inner = np.minimum([at[last], size[last] - at[last]], [[BEFORE], [LENGTH]]).astype(np.uint8)
        _, distinct = np.unique(np.column_stack([around[last], *inner]), axis=0, return_index=True)
        held = [x[last[np.sort(distinct)]] for x in both]
        own = bits[n - batch.num_rows :]
        hit = pa.array(own != 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").filter(hit), batch.column("at").filter(hit), pa.array(own).filter(hit)], ["row", "at", "bits"]
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeated strings of each text; a text without any stays whole."""
    for batch in batches:
        out = []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            at = bits = np.empty(0, np.int64)
            if found.is_valid:
                at, bits = (found.values.field(i).to_numpy() for i in (0, 1))
            which, back = np.nonzero(bits[:, None] >> np.arange(PLACES) & 1)
            depth = np.zeros(len(data) + 1, np.int64)
            starts = np.unique(at[which] - back)
            depth[starts] += 1
            depth[starts + LENGTH] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), runs, data[~gone].tobytes()))
        removed, runs, kept = zip(*out, strict=True) if out else ([], [], [])
        numbers = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes that they repeat from smaller ones.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``kept`` has the
    UTF-8 bytes of the text that no string of ``LENGTH`` bytes covers which also
    occurs in a document with a smaller ``doc_id``.  Null counts as empty; texts
    shorter than that stay whole, as do repeated rows of one ``doc_id`` towards
    each other and rows without a ``doc_id``.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = tables.texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    grams = texts.where("doc_id is not null").mapInArrow(_grams, "doc_id bigint, gram bigint")
    same = Window.partitionBy("gram")
    shared = grams.select("doc_id", "gram", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"))
    shared = shared.where("low < high").groupBy("doc_id").agg(F.collect_set("gram").alias("shared"))
    shared = scratch.save(shared, "shared")
    rows = scratch.save(texts.join(shared, "doc_id", "left").withColumn("row", F.monotonically_increasing_id()), "rows")
    cuts = F.percentile_approx("gram", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    splitters = np.array(shared.select(F.explode("shared").alias("gram")).agg(cuts).first()[0] or [], np.int64)
    some = rows.where("shared is not null")
    suffixes = some.select("row", "doc_id", "text", "shared").mapInArrow(
        lambda batches: _suffixes(batches, splitters), "part bigint, gram bigint, doc_id bigint, row bigint, at bigint, size bigint, around binary"
    )
    in_order = suffixes.repartition("part").sortWithinPartitions("gram", "doc_id")
    found = in_order.mapInArrow(_repeated, "row bigint, at bigint, bits bigint")
    found = scratch.save(found.groupBy("row").agg(F.collect_list(F.struct("at", "bits")).alias("found")), "found")
    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    cut = some.join(found, "row", "left").select("doc_id", size, "text", "found").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    none = F.lit(0).cast("bigint")
    whole = rows.where("shared is null").select(
        "doc_id", size, none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept")
    )
    return cut.union(whole)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the whole document table keeps, as a digest of the remaining bytes."""
    kept = without_repeats(tables.read(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
