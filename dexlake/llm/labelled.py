"""Bounded samples of labelled documents, and calibration of a classifier's scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.llm import tables


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def sample(labels: DataFrame, label: str, rows: int, folds: int, fold: int) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out fold: ``doc_id``, ``label``, ``part``.

    The rows are taken in the order of a hash, so reruns agree.  ``part``
    deals them into five parts of about equal size, to fit the steps of a model
    on different rows.  Rows without id or label are ignored; of several rows
    for one id the smallest label counts.
    """
    ids = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("double").alias("label"))
    ids = ids.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    order = F.xxhash64(F.lit(label), "doc_id")
    ids = ids.where(~held_out(F.col("doc_id"), folds, fold)).orderBy(order, "doc_id").limit(rows)
    return ids.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(5)))


def with_texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The sampled documents; ``ids`` holds a bounded number of rows and is sent to every task."""
    return tables.texts(docs).join(F.broadcast(ids), "doc_id")


class Isotonic:
    """A rising step curve from raw score to probability, fitted by pooling adjacent violators.

    Scores are counted in ``bins`` equal bins between ``low`` and ``high``, so
    the fit needs a bounded table however many rows there are.
    """

    def __init__(self, scored: DataFrame, low: float = 0.0, high: float = 1.0, bins: int = 1000):
        """``scored`` has the columns ``raw`` and ``label`` (0 or 1)."""
        at = F.least(F.greatest(F.floor((F.col("raw") - low) / (high - low) * bins), F.lit(0)), F.lit(bins - 1))
        counts = scored.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()
        blocks: list[list[float]] = []
        for bin_, n, ones in sorted(map(tuple, counts)):
            blocks.append([bin_ + 0.5, n, ones])
            while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
                x, n, ones = blocks.pop()
                last = blocks[-1]
                last[:] = (last[0] * last[1] + x * n) / (last[1] + n), last[1] + n, last[2] + ones
        self.x = low + np.array([b[0] for b in blocks]) * (high - low) / bins
        self.y = np.array([b[2] / b[1] for b in blocks])
        self.low, self.high = low, high

    def column(self, raw: str) -> Column:
        """Calibrated scores from 0 to 1; a hundredth keeps the raw order inside a step.

        They are Spark expressions: a further Python function in the same tasks
        would double the Python processes that hold memory on each executor.
        ``raw`` is read several times, so it should be a stored or once computed column.
        """
        at, place = F.col(raw), (F.col(raw) - self.low) / (self.high - self.low)
        place = F.least(F.greatest(place, F.lit(0.0)), F.lit(1.0))
        if not len(self.x):
            return 0.99 * place + 0.01 * place
        # Each line begins at a point of the curve and runs to the next; before the first and after the last it is level.
        starts = [(-np.inf, self.x[0], self.y[0], 0.0), *zip(self.x, self.x, self.y, [*(np.diff(self.y) / np.diff(self.x)), 0.0], strict=True)]
        names = ("after", "x", "y", "slope")
        lines = F.array(*[F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(names, line, strict=True)]) for line in starts])
        line = F.element_at(F.filter(lines, lambda s: s["after"] <= at), -1)
        return 0.99 * (line["slope"] * (at - line["x"]) + line["y"]) + 0.01 * place
