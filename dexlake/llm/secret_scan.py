"""Secrets in texts: fixed formats, and strings that look drawn at random.

Two Markov chains over characters, one of random strings and one of ordinary
words, are counted over the whole corpus.  The labelled samples are the secrets
in fixed formats on one side and the remaining text on the other.  A string
whose likelihood ratio clearly favours the random chain is a secret of unknown
format.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.spans import SPANS, Span, in_order, written

KINDS = ["assign", "access", "hex"]
RANDOM = "random"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

# Characters of random strings; every other one ends a string.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Those that may join a string to the next one, as in a path.
JOINTS = b"/_=-"
STATES = len(ALPHABET) + 1
STATE = np.zeros(256, np.int64)
STATE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, STATES)

# Shortest string that is scored, and the log-likelihood ratio that makes it a secret.
SHORTEST, LOG_RATIO = 20, 15.0
# Observations that don't count, so that a rare string doesn't vouch for itself.
DISCOUNT = 2
# Weight of single characters in a transition's probability, in observations.
PRIOR = 100.0


def formatted(text: str) -> list[Span]:
    """Secrets in fixed formats; matches of one kind never overlap."""
    out = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    if ":" in text or "=" in text:
        out += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(out, KINDS)


def steps(text: bytes) -> np.ndarray:
    """Number of each character pair's transition; one that starts or ends outside a string counts too."""
    state = STATE[np.frombuffer(b" " + text + b" ", np.uint8)]
    return state[:-1] * STATES + state[1:]


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of transitions in secrets and in all other text, summed over the batch."""
    for batch in batches:
        counts = np.zeros((2, STATES * STATES), np.int64)
        for text in batch.column(1):
            text = text.as_py() or ""
            counts[0] += np.bincount(steps(text.encode("utf-8", "surrogatepass")), minlength=STATES * STATES)
            for kind, start, end in formatted(text):
                value = ASSIGN.fullmatch(text[start:end])[2] if kind == "assign" else text[start:end]
                own = np.bincount(steps(value.encode()), minlength=STATES * STATES)
                counts += np.stack([-own, own])
        label, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(step), pa.array(counts[label, step])], ["label", "step", "n"])


def learn_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each transition."""
    counted = tables.texts(docs).mapInArrow(_transitions, "label bigint, step bigint, n bigint")
    counts = np.zeros((2, STATES * STATES))
    for label, step, n in counted.groupBy("label", "step").agg(F.sum("n")).collect():
        counts[label, step] = max(0, n - DISCOUNT)
    chains = counts.reshape(2, STATES, STATES)[:, :, 1:]
    single = chains.sum(axis=1, keepdims=True) + 0.5  # stands in for pairs that are rarely seen
    chains = chains + PRIOR * single / single.sum(axis=2, keepdims=True)
    chains = np.log(chains / chains.sum(axis=2, keepdims=True))
    return np.hstack([np.zeros((STATES, 1)), chains[1] - chains[0]]).ravel()


def random_strings(text: str, ratios: np.ndarray, known: list[Span]) -> list[Span]:
    """Strings outside the known spans that the random chain explains far better.

    A known span cuts its string; each piece beside it is scored on its own,
    without the mark that joins it to the span.
    """
    data = text.encode("utf-8", "surrogatepass")
    step = steps(data)
    inside = np.concatenate([[False], step % STATES > 0])
    if known:
        at = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        for _, start, end in known:
            inside[at[start] + 1 : at[end] + 1] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= SHORTEST
    if not long.any():
        return []
    total = np.concatenate([[0.0], np.cumsum(ratios[step])])
    out = []
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        start += step[start] >= STATES and data[start] in JOINTS
        end -= step[end] % STATES > 0 and data[end - 1] in JOINTS
        score = ratios[STATE[data[start]]] + total[end] - total[start + 1]
        if end - start >= SHORTEST and score >= LOG_RATIO:
            at_start = len(data[:start].decode("utf-8", "surrogatepass"))
            out.append((RANDOM, at_start, at_start + int(end - start)))
    return out


def secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``base`` and ``discovered`` spans.

    ``base`` has the fixed formats, ``discovered`` the random strings besides.
    Positions are code points, ends exclusive.  Null and empty texts have no
    spans; repeated rows stay rows; other columns are ignored.
    """
    ratios = learn_ratios(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            base, more = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base.append(formatted(text))
                more.append(random_strings(text, ratios, base[-1]))
            columns = [[[dict(kind=k, start=a, end=b) for k, a, b in row] for row in rows] for rows in (base, more)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c in columns)], ["doc_id", "base", "discovered"]
            )

    return tables.texts(docs).mapInArrow(found, f"doc_id bigint, base {SPANS}, discovered {SPANS}")


def secret_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole document table: counts, all spans, and a digest of the fixed formats."""

    @F.udf("struct<digest:string,spans:string>", useArrow=True)
    def summary(base: list, discovered: list) -> tuple[str, str]:
        base, discovered = [tuple(s) for s in base], [tuple(s) for s in discovered]
        digest = hashlib.sha256(written(in_order(base, KINDS)).encode()).hexdigest()
        return digest, written(in_order(base + discovered, [*KINDS, RANDOM]))

    found = secrets(tables.read(spark, root, "documents")).withColumn("summary", summary("base", "discovered"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.col("summary.digest").alias("base_sha256"), F.col("summary.spans").alias("spans"))
