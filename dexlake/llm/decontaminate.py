"""Benchmark passages in documents, found by a prefix-filtered containment join.

A benchmark item is a set of windows of ten consecutive words.  A document
contains a window only if it contains all of the window's shingles, so one of
them, the rarest in the documents, is enough to find every candidate.

1. One scan of the documents keeps the stretches of words whose shingles all
   occur in the benchmark, by a hash table of bounded size, and drops stretches
   shorter than the shortest window.
2. Equal stretches are handled once, however many documents share them.
3. Each window joins the stretches on its rarest shingle; position and length
   bounds and a comparison of all words confirm it.

Everything is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.scratch import Scratch

WINDOW = 10
SHINGLE = 5
# The table of shingles that the benchmark has takes 2**MOST_SLOTS bytes (4 MB) at most.
MOST_SLOTS = 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of digits, ASCII letters in lower case and any other character above U+007F.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), F.lit(0))


def _positions(tokens: Column, size: int) -> Column:
    """Start of every run of ``size`` words."""
    last = F.size(tokens) - size
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _shingle(tokens: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(size)])


def _exploded(df: DataFrame, tokens: str, sizes: list[int]) -> DataFrame:
    """A row for each shingle: its start ``at``, its word count ``size`` and its hash ``shingle``."""

    def rows(size: int) -> Column:
        return F.transform(
            _positions(F.col(tokens), size),
            lambda at: F.struct(
                at.alias("at"), F.lit(size).alias("size"), _shingle(F.col(tokens), at, size).alias("shingle")
            ),
        )

    return df.select("*", F.inline(F.flatten(F.array(*map(rows, sizes)))))


def _flags(shingles: DataFrame) -> bytes:
    """A byte for each slot of a table of bounded size: 1 where a hash falls, else 0."""
    slots = 2 ** min(MOST_SLOTS, max(15, (32 * shingles.count()).bit_length()))
    number = F.pmod("shingle", F.lit(slots)) + 1
    parts = shingles.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    flags = np.zeros((slots // 2**15, 2**15), np.uint8)
    for part, bits in parts.collect():
        flags[part - 1] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return flags.tobytes()


def _covered(tokens: Column, flags: bytes, sizes: list[int]) -> Column:
    """Positions of the words that known shingles cover, in order."""
    table = F.lit(flags)

    def known(at: Column, size: int) -> Column:
        slot = F.pmod(_shingle(tokens, at, size), F.lit(len(flags))).cast("int")
        return F.substring(table, slot + 1, F.lit(1)) == F.lit(b"\x01")

    def covered(size: int) -> Column:
        starts = F.filter(_positions(tokens, size), lambda at: known(at, size))
        return F.flatten(F.transform(starts, lambda at: F.sequence(at, at + size - 1)))

    return F.array_sort(F.array_distinct(F.flatten(F.array(*map(covered, sizes)))))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``;
    further columns are ignored.  Returns one row per document row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (sorted ids of the items with an occurring window) and ``contaminated``.

    An item of fewer than ten words is one window; a null or wordless text on
    either side has no words and matches nothing.  Rows that share an
    ``item_id`` count as one item, and a null ``item_id`` as the empty id.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    item_words = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w")
    ).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - WINDOW, F.lit(0)))
    windows = scratch.save(
        item_words.select("item", F.explode(F.transform(starts, lambda at: F.slice("w", at + 1, WINDOW))).alias("window"))
        .distinct(),
        "windows",
    )
    length = F.size("window")
    by_size = windows.groupBy(F.least(length, F.lit(SHINGLE)).alias("size")).agg(F.min(length).alias("least")).collect()
    texts = tables.texts(docs).select("doc_id", words(F.col("text")).alias("w"))
    if not by_size:
        return texts.select(
            "doc_id",
            F.size("w").cast("bigint").alias("n_words"),
            F.lit(0).cast("bigint").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
            F.lit(False).alias("contaminated"),
        )
    sizes, shortest = sorted(r["size"] for r in by_size), min(r["least"] for r in by_size)

    distinct_windows = windows.select("window").distinct()
    full = F.least(F.size("window"), F.lit(SHINGLE)) == F.col("size")
    window_shingles = scratch.save(_exploded(distinct_windows, "window", sizes).where(full), "window-shingles")
    known = window_shingles.select("shingle").distinct()

    at = F.col("covered")
    begins = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
    ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1))
    spans = F.filter(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda s: s["b"] - s["a"] + 1 >= shortest)
    stretch = F.transform("spans", lambda s: F.array_join(F.slice("w", s["a"] + 1, s["b"] - s["a"] + 1), " "))
    scanned = scratch.save(
        texts.withColumn("covered", _covered(F.col("w"), _flags(known), sizes))
        .withColumn("spans", spans)
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("w").cast("bigint").alias("n_words"),
            stretch.alias("stretches"),
        ),
        "scanned",
    )

    # Equal stretches once, with the number of their occurrences.
    places = scanned.select("row", F.explode("stretches").alias("stretch"))
    distinct = places.groupBy("stretch").agg(F.count("*").alias("n")).withColumn("w", F.split("stretch", " "))
    tokens = scratch.save(_exploded(distinct, "w", sizes), "stretch-shingles")

    # The rarest shingle of each window; a window with one that never occurs can't occur.
    frequency = tokens.groupBy("shingle").agg(F.sum("n").alias("n"))
    prefix = (
        window_shingles.join(frequency, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "rarest.at", "rarest.shingle")
    )
    start = F.col("tokens.at") - F.col("prefix.at")
    inside = (start >= 0) & (start + F.size("window") <= F.size("w"))
    same = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = scratch.save(
        tokens.alias("tokens")
        .join(prefix.alias("prefix"), F.col("tokens.shingle") == F.col("prefix.shingle"))
        .where(inside & same)
        .select("stretch", "window", start.alias("start")),
        "found",
    )
    hit = (
        found.select("stretch", F.explode(F.sequence("start", F.col("start") + F.size("window") - 1)).alias("word"))
        .distinct()
        .groupBy("stretch")
        .agg(F.count("*").alias("n_hit"))
    )
    items = found.select("stretch", "window").join(windows, "window").groupBy("stretch").agg(
        F.collect_set("item").alias("items")
    )
    marked = scratch.save(hit.join(items, "stretch"), "marked")
    by_row = places.join(marked, "stretch").groupBy("row").agg(
        F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return scanned.join(by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of the whole document table, with a digest of the items found."""
    found = contamination(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
