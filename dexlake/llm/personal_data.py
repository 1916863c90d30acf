"""Personal data in texts: fixed formats, and identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers have formats of their
own.  Each one found is a seed: the words before it are a pattern.  Patterns and
the identifiers seen in them form a graph on which Spark passes confidence back
and forth, so patterns that mostly introduce personal data rise.  These patterns
then mark identifiers of any format.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dexlake.llm import tables
from dexlake.llm.scratch import Scratch
from dexlake.llm.spans import SPANS, Covered, Span, in_order, masked, written

KINDS = ["email", "ip", "card", "phone"]
DISCOVERED = "identifier"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\S+")
# Groups of digits with a space between them, or a word with a digit; both from the beginning of a word.
GROUP = r"(?:\([0-9]++\)|[0-9]++)(?:[./-][0-9]++)*+"
NUMBERED = re.compile(
    rf"""(?<!\S)(?:["'\[{{<]*+\(?(?P<groups>{GROUP}(?:\x20{GROUP}(?![^\s.,;:!?)\]}}>"']))+)|[^\s0-9]*+[0-9]\S*+)"""
)
OPENING, CLOSING = "([{<\"'", ".,;:!?)]}>\"'"

# Rounds of passing confidence, at least, and what a pattern needs to be used.
ROUNDS = 3
LEAST_KNOWN, CONFIDENCE = 5, 0.8
# Digits that make a word a candidate in any context; others count in contexts that hold little else.
LEAST_DIGITS = 5
# Slots of the table that tells which contexts are worth a look.
SLOTS = 2**24
BYTES = SLOTS // 8 - 1

CANDIDATES = "array<struct<pattern:string,word:string,digits:int,start:bigint,end:bigint>>"


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def formatted(text: str) -> list[Span]:
    """Personal data in fixed formats; matches of one kind never overlap."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start, domain = len(local.rstrip(LOCAL)) + free, DOMAIN.match(text, at)
        free = at + 1
        if start < at and domain:
            out.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    if not DIGIT.search(text):
        return out
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) <= 40 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
            out.append(("phone", *m.span()))
    return in_order(out, KINDS)


def pattern(text: str, start: int) -> str:
    """The two words before a place in lower case, with ``0`` for digits; empty without two words."""
    reach, before = 60, text[max(0, start - 60) : start].rstrip(OPENING).lower().split()
    while len(before) < 3 and reach < start:  # the first word read may be a part of one
        reach *= 2
        before = text[max(0, start - reach) : start].rstrip(OPENING).lower().split()
    return DIGIT.sub("0", " ".join(before[-2:])) if len(before) >= 2 else ""


def numbers(text: str, known: list[Span]) -> list[Span]:
    """Words with a digit, and neighbouring groups of digits as one, that no known span touches."""
    if not DIGIT.search(text):
        return []
    out, covered = [], Covered(known)
    for m in NUMBERED.finditer(text):
        start, end = m.span("groups")
        if start < 0:
            word = m[0].rstrip(CLOSING)
            start, end = m.start() + len(word) - len(word.lstrip(OPENING)), m.start() + len(word)
        if not covered.touches(start, end):
            out.append((DISCOVERED, start, end))
    return out


def identifiers(text: str, known: list[Span]) -> list[Span]:
    """Those of ``numbers`` with enough digits to count in any context."""
    return [s for s in numbers(text, known) if len(DIGIT.findall(text, s[1], s[2])) >= LEAST_DIGITS]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each identifier with the pattern before it, and whether its format makes it a seed."""
    for batch in batches:
        rows = set()
        for text in batch.column(1):
            text = text.as_py() or ""
            known = formatted(text)
            for kind, start, end in known + identifiers(text, known):
                if p := pattern(text, start):
                    rows.add((p, hashlib.md5(text[start:end].encode()).hexdigest()[:16], kind != DISCOVERED))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = [pa.string(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["pattern", "instance", "seed"])


def learn_patterns(docs: DataFrame) -> DataFrame:
    """Confident patterns of a document table: ``pattern``, ``confidence`` and number ``n`` of identifiers.

    A pattern's confidence is the mean score of the distinct identifiers in it,
    with one unknown identifier added.  Seeds score 1; another identifier takes
    the best confidence of its patterns.  Each round works out both anew, from
    the patterns with enough identifiers that are seeds or score high by then,
    so identifiers of one pattern lead to the next.  Rounds end when they add no
    confident pattern.
    """
    scratch = Scratch(docs.sparkSession, "patterns")
    seen = tables.texts(docs).mapInArrow(_mentions, "pattern string, instance string, seed boolean")
    edges = scratch.save(seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "edges")
    seeds = edges.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("seeded"))
    seeds = scratch.save(seeds, "seeds")
    scores, before = seeds.withColumnRenamed("seeded", "score"), 0
    for i in itertools.count(1):
        certain = F.count_if(F.col("score") >= CONFIDENCE)
        sums = edges.join(scores, "instance").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), certain.alias("certain"), F.count("*").alias("n")
        )
        confidence = scratch.save(sums.where(F.col("certain") >= LEAST_KNOWN), f"confidence-{i}")
        found = confidence.where(F.col("confidence") >= CONFIDENCE).count()
        if found == before and (i >= ROUNDS or not found):
            break
        before = found
        best = edges.join(confidence, "pattern").groupBy("instance").agg(F.max("confidence").alias("best"))
        scores = seeds.join(best, "instance", "left").select("instance", F.greatest("seeded", "best").alias("score"))
        scores = scratch.save(scores, f"scores-{i}")
    return confidence.where(F.col("confidence") >= CONFIDENCE).select("pattern", "confidence", "n")


class Slots:
    """A table of fixed size that tells which contexts may be among some patterns.

    A pattern sets a bit where its checksum falls, in the map for the size of
    its ``n``, by number of digits to the base 16.
    """

    def __init__(self, patterns: DataFrame):
        number = F.crc32(F.col("pattern").cast("binary")) % SLOTS + 1
        size = F.length(F.hex("n")).alias("size")
        parts = patterns.groupBy(size, F.bitmap_bucket_number(number).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
        )
        self.maps: dict[int, bytearray] = {}
        for size, part, own in parts.collect():
            self.maps.setdefault(size, bytearray(SLOTS // 8))[(part - 1) * len(own) : part * len(own)] = own
        self.all = bytes(np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in self.maps.values()])) if self.maps else b""

    def most(self, context: str) -> int:
        """More than the ``n`` of the context if it is one of the patterns; mostly 0 if it isn't."""
        at = crc32(context.encode("utf-8", "surrogatepass")) % SLOTS
        return max((16**size for size, bits in self.maps.items() if bits[at >> 3] >> (at & 7) & 1), default=0)

    def after(self, words: list[str]) -> list[int]:
        """Places of the words whose two predecessors may be one of the patterns."""
        if not self.maps:
            return []
        first, second = (sep.join(words[:-1]).encode("utf-8", "surrogatepass").split(b"\n") for sep in ("\n", "\n "))
        at = np.fromiter(map(crc32, second[1:], map(crc32, first)), np.uint32)
        return (np.flatnonzero(np.frombuffer(self.all, np.uint8)[(at >> 3) & BYTES] >> (at & 7) & 1) + 2).tolist()


def plain_words(text: str, covered: Covered, slots: Slots) -> Iterator[tuple[str, int, int]]:
    """Pattern, start and end of words without digits that may stand in one of the contexts."""
    words = DIGIT.sub("0", text.lower()).split() if slots.maps else []
    if hits := slots.after(words):
        places = [m.span() for m in WORD.finditer(text)]
        for start, end in (places[i] for i in hits):
            word = text[start:end].rstrip(CLOSING)
            begin = start + len(word) - len(word.lstrip(OPENING))
            if begin < start + len(word) and not DIGIT.search(word) and not covered.touches(begin, start + len(word)):
                yield pattern(text, begin), begin, start + len(word)


def candidates(text: str, known: list[Span], confident: Slots, sure: Slots) -> list[tuple]:
    """Words that may stand in a context of their kind, as ``CANDIDATES``."""
    found = [(pattern(text, start), start, end) for _, start, end in numbers(text, known)]
    out = []
    for p, start, end in [*found, *plain_words(text, Covered(known), sure)]:
        digits = len(DIGIT.findall(text, start, end))
        if p and (sure if digits < LEAST_DIGITS else confident).most(p):
            out.append((p, text[start:end].lower(), digits, start, end))
    return out


def _sure(docs: DataFrame, patterns: DataFrame, scratch: Scratch) -> DataFrame:
    """``patterns`` and whether each is ``sure``: confident also when all words with few digits or none in it count as unknown.

    That fails as soon as there are a quarter as many such words as
    identifiers, so a batch that holds more of them says so in one row.
    """
    confident = Slots(patterns)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, set[str]] = {}
            for text in batch.column(1):
                text = text.as_py() or ""
                known = formatted(text)
                few = [(pattern(text, s), s, e) for _, s, e in numbers(text, known) if len(DIGIT.findall(text, s, e)) < LEAST_DIGITS]
                for p, start, end in [*few, *plain_words(text, Covered(known), confident)]:
                    if len(own := found.setdefault(p, set())) <= confident.most(p) // 4:
                        own.add(text[start:end].lower())
            rows = [(p, w) for p, own in found.items() if p and (most := confident.most(p)) for w in (own if len(own) <= most // 4 else [None])]
            columns = zip(*rows, strict=True) if rows else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.string()) for c in columns], ["pattern", "word"])

    words = tables.texts(docs).mapInArrow(others, "pattern string, word string").distinct()
    words = words.groupBy("pattern").agg(F.count("word").alias("others"), F.count_if(F.col("word").isNull()).alias("many"))
    known, n = F.col("confidence") * (F.col("n") + 1), F.col("n") + F.coalesce("others", F.lit(0)) + 1
    sure = (F.coalesce("many", F.lit(0)) == 0) & (known / n >= CONFIDENCE)
    return scratch.save(patterns.join(words, "pattern", "left").select("pattern", "n", sure.alias("sure")), "patterns")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in a batch, in lower case and without marks around it."""
    for batch in batches:
        counts = Counter()
        for text in batch.column(1):
            counts.update((text.as_py() or "").lower().split())
        words = [w.rstrip(CLOSING).lstrip(OPENING) for w in counts]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _confirmed(docs: DataFrame, seen: DataFrame, patterns: DataFrame, scratch: Scratch) -> DataFrame:
    """Candidates that their context makes identifiers.

    One with few digits or none needs a sure context.  One without digits must
    also stand in such contexts in half of its occurrences, which ordinary words
    don't.
    """
    placed = scratch.save(seen.join(patterns, "pattern").where((F.col("digits") >= LEAST_DIGITS) | F.col("sure")), "placed")
    plain = placed.where("digits = 0")
    if plain.isEmpty():
        return placed
    inside = plain.groupBy("word").agg(F.count("*").alias("inside"))
    total = tables.texts(docs).mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("total"))
    rare = scratch.save(inside.join(total, "word").where("2 * inside >= total").select("word"), "rare")
    return placed.where("digits > 0").unionByName(plain.join(rare, "word", "left_semi"))


def _located(docs: DataFrame, kept: Column) -> DataFrame:
    """The struct ``kept`` of every document as ``doc``, with its ``base`` and ``discovered`` spans.

    Candidates meet the patterns in a join, so neither has to fit in one place.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    patterns = _sure(docs, learn_patterns(docs), scratch)
    confident, sure = Slots(patterns), Slots(patterns.where("sure"))
    rows = docs.select(kept.alias("doc"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc"], *StructType.fromDDL(f"base {SPANS}, candidates {CANDIDATES}").fields])
    kinds = to_arrow_schema(StructType(schema.fields[1:])).types

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = formatted(text)
                base.append(known)
                more.append(candidates(text, known, confident, sure) if confident.maps else [])
            columns = [
                pa.array([[dict(zip([f.name for f in kind.value_type], x, strict=True)) for x in row] for row in rows], kind)
                for rows, kind in zip((base, more), kinds, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    read = scratch.save(rows.mapInArrow(found, schema).withColumn("row", F.monotonically_increasing_id()), "read")
    seen = read.select("row", F.inline("candidates"))
    chosen = _confirmed(docs, seen, patterns, scratch)
    span = F.struct(F.lit(DISCOVERED).alias("kind"), "start", "end")
    spans = chosen.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("discovered"))
    discovered = F.coalesce("discovered", F.array().cast(SPANS)).alias("discovered")
    return read.join(spans, "row", "left").select("doc", "base", discovered)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``base`` and ``discovered`` spans.

    ``base`` has the fixed formats, ``discovered`` what the learned contexts
    add.  Positions are code points, ends exclusive.  Null and empty texts have
    no spans; repeated rows stay rows.
    """
    docs = tables.texts(docs)
    return _located(docs, F.struct("doc_id")).select("doc.doc_id", "base", "discovered")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; null texts stay null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, base: pa.Array, discovered: pa.Array) -> pa.Array:
        rows = ((t.as_py(), [*b.as_py(), *d.as_py()]) for t, b, d in zip(texts, base, discovered, strict=True))
        return pa.array((None if t is None else masked(t, [tuple(s.values()) for s in spans]) for t, spans in rows), pa.string())

    text = redacted("doc.text", "base", "discovered")
    return _located(docs, F.struct("*")).select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole document table: counts, all spans, and a digest of the fixed formats."""

    @F.udf("struct<digest:string,spans:string>", useArrow=True)
    def summary(base: list, discovered: list) -> tuple[str, str]:
        base, discovered = [tuple(s) for s in base], [tuple(s) for s in discovered]
        digest = hashlib.sha256(written(in_order(base, KINDS)).encode()).hexdigest()
        return digest, written(in_order(base + discovered, [*KINDS, DISCOVERED]))

    found = personal_data(tables.read(spark, root, "documents")).withColumn("summary", summary("base", "discovered"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.col("summary.digest").alias("base_sha256"), F.col("summary.spans").alias("spans"))
