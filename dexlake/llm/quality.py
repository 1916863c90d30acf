"""Quality scores: ridge regression over random Fourier features of document statistics.

The random features approximate a Gaussian kernel, so a linear fit draws curved
borders.  Every partition sums its part of the normal equations, the sums are
added up as a tree, and the driver solves one system of fixed size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import labelled, tables
from dexlake.llm.scratch import Scratch

FOURIER_FEATURES = 200
# Width of the kernel, in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
# Labelled documents that the regression and the calibration are fitted on, at most.
LABELLED_ROWS = 20_000
FOLDS, TEST_FOLD = 5, 0
THRESHOLD = 0.3

MARK = re.compile(r"[^\w\s]")
STATISTICS = [
    "log_words", "log_chars", "word_length", "long_words", "capitals", "digits", "marks", "odd_marks",
    "marks_inside", "distinct_words", "top_word", "repeated_lines", "repeated_pairs", "line_words", "lone_marks",
]


def statistics(text: str | None) -> list[float]:
    """Shape of one text, in the order of ``STATISTICS``; null counts as empty."""
    text = text or ""
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    n, chars, counts = max(1, len(words)), max(1, len(text)), Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    marks = len(MARK.findall(text))
    common = sum(map(text.count, ".,;:'\"-?()"))
    pairs = set(zip(words, words[1:], strict=False))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(len(text))),
        float(lengths.sum()) / n,
        float((lengths > 14).sum()) / n,
        sum(map(str.isupper, text)) / chars,
        sum(map(str.isdigit, text)) / chars,
        marks / n,
        (marks - common) / n,
        sum(w[-1:] in "!#$%&*|" for w in words) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(pairs) / max(1, len(words) - 1),
        float(np.log1p(len(words) / max(1, len(lines)))),
        sum(v for w, v in counts.items() if not any(map(str.isalnum, w))) / n,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of statistics of every text."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], ["doc_id", "x"])

    return tables.texts(docs).mapInArrow(computed, "doc_id bigint, x array<double>")


class FourierRidge:
    """Ridge regression on random cosines of standardized statistics."""

    def __init__(self, rows: DataFrame, seed: int = 1):
        """``rows`` has ``x`` (array) and ``label``."""
        size = len(STATISTICS)
        moments = [f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]
        found = np.array([v or 0.0 for v in rows.agg(*moments).first()]).reshape(size, 2)
        self.mean, self.scale = found[:, 0], np.where(found[:, 1] > 1e-9, found[:, 1], 1.0)
        draw = np.random.default_rng(seed)
        self.directions = draw.normal(0, 1 / WIDTH, (size, FOURIER_FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FOURIER_FEATURES)

        def sums(part: Iterator) -> Iterator[np.ndarray]:
            total = np.zeros((FOURIER_FEATURES + 2, FOURIER_FEATURES + 2))
            values = [(*r["x"], r["label"]) for r in part]
            for at in range(0, len(values), 1000):
                block = np.array(values[at : at + 1000])
                z = np.column_stack([self.expand(block[:, :-1]), block[:, -1]])
                total += z.T @ z
            yield total

        total = rows.select("x", "label").rdd.mapPartitions(sums).treeReduce(np.add)
        gram, target = total[:-1, :-1], total[:-1, -1]
        self.weights = np.linalg.solve(gram + RIDGE * max(1.0, gram[0, 0]) * np.eye(len(gram)), target)

    def expand(self, x: np.ndarray) -> np.ndarray:
        """A constant and the random cosines of each row."""
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(x)), np.cos(x @ self.directions + self.phases)])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights


def _scored(rows: DataFrame, model: FourierRidge) -> DataFrame:
    """``rows`` with the regression's value ``raw`` in place of ``x``."""
    rest = [c for c in rows.columns if c != "x"]

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(model.raw(x))], [*rest, "raw"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(computed, ", ".join([*(f"{c} {kinds[c]}" for c in rest), "raw double"]))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is of good quality: ``doc_id``, ``score`` and ``predicted``.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (0 or 1).
    The model learns from at most ``LABELLED_ROWS`` labelled documents outside
    the held-out fifth.  Null and empty texts are scored by the statistics of
    an empty text.  Without labelled documents every score is 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stats = scratch.save(with_statistics(docs), "statistics")
    ids = labelled.sample(labels, "quality", LABELLED_ROWS, FOLDS, TEST_FOLD)
    known = scratch.save(stats.join(F.broadcast(ids), "doc_id").repartition(8, "doc_id"), "labelled")
    if known.where("part < 4").isEmpty():
        return stats.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    model = FourierRidge(known.where("part < 4"))
    curve = labelled.Isotonic(_scored(known.where("part = 4"), model), low=-0.5, high=1.5)
    scored = _scored(stats, model).select("doc_id", curve.column("raw").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole document table, with the rows held out from learning marked."""
    scored = quality(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"))
    out = labelled.held_out(F.col("doc_id"), FOLDS, TEST_FOLD)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")
