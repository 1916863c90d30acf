"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of a lexicon, its nearness to words of address,
capitals, punctuation and disguised spellings.  The lexicon starts from a short
list of insults and takes in the words and word beginnings that mark toxic
documents among the labelled ones, so it follows the languages of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlake.functions.once import computed_once
from dexlake.llm import labelled, tables
from dexlake.llm.scratch import Scratch

# Insults that count as toxic before any label is seen.
INSULTS = [
    "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "ugly", "worthless",
]
# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "u", "tu", "te", "toi", "ton", "vous", "votre",
    "du", "dich", "dir", "dein", "ihr", "euch", "sie", "ti", "usted", "ustedes", "vosotros",
}
# Labelled documents that the lexicon, the trees and the calibration are fitted on, at most.
LABELLED_ROWS = 15_000
PARTS = 5
LEXICON_PARTS, TREE_PARTS, CURVE_PARTS = range(2), range(2, 4), range(4, 5)
# Learned lexicon entries, at most.
LEXICON_SIZE = 1_000
FOLDS, TEST_FOLD = 3, 1
THRESHOLD = 0.7

WORD = re.compile(r"[^\W\d_]+")
# Digits or marks between two letters, as in a disguised spelling.
DISGUISE = re.compile(r"[^\W\d_][0-9@$!*.\-]{1,3}[^\W\d_]")
CAPITALS = bytes(range(65, 91))
LEET = str.maketrans("013457@$!", "oieastasi", "*.-")
FEATURES = [
    "hits", "hits_per_word", "distinct_hits", "hits_near_address", "address_per_word", "capital_letters",
    "capital_words", "exclamations", "questions", "other_marks", "disguised", "disguised_hits", "log_words",
]


def terms(text: str | None) -> set[str]:
    """Distinct words of a text and their beginnings of four and five letters, marked with ``*``."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:n] + "*" for n in (4, 5) for w in found if len(w) >= n}


class Lexicon(dict):
    """Whether a word or its beginning is in the lexicon; remembers ``most`` words at most."""

    def __init__(self, entries: set[str], most: int = 100_000):
        super().__init__()
        self.entries, self.most = entries, most

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = not self.entries.isdisjoint((word, word[:4] + "*", word[:5] + "*"))
        return found

    def __reduce__(self) -> tuple:
        return Lexicon, (self.entries, self.most)


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``; null counts as empty."""
    text = text or ""
    raw, found = WORD.findall(text), WORD.findall(text.lower())
    n, data = max(1, len(found)), text.encode("utf-8", "surrogatepass")
    hits = [i for i, w in enumerate(found) if lexicon[w]]
    near = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - 4) : i + 5]) for i in hits)
    disguised = [w for w in text.split() if DISGUISE.search(w)] if DISGUISE.search(text) else []
    return [
        float(np.log1p(len(hits))),
        len(hits) / n,
        float(len({found[i] for i in hits})),
        float(near),
        sum(map(SECOND_PERSON.__contains__, found)) / n,
        (len(data) - len(data.translate(None, CAPITALS))) / max(1, len(data)),
        (sum(map(str.isupper, raw)) - text.count(" I ")) / n,
        text.count("!") / n,
        text.count("?") / n,
        sum(map(text.count, "#$%&*@")) / n,
        len(disguised) / n,
        float(sum(lexicon[w.lower().translate(LEET).strip(",:;?")] for w in disguised)),
        float(np.log1p(len(found))),
    ]


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """Insults plus terms that mark toxic documents; ``docs`` has ``text`` and ``label``.

    A term counts if at least four toxic documents and one in a hundred of them
    have it, and its odds there are twelve times those in the others.
    """

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                own = sorted(terms(text.as_py()))
                marks = pa.array([label.as_py()] * len(own), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), marks], ["term", "label"])

    docs = docs.dropDuplicates(["text"]).select("text", "label")
    n, toxic = docs.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = docs.mapInArrow(distinct_terms, "term string, label double").groupBy("term").agg(
        F.sum("label").alias("bad"), F.count("*").alias("n")
    )
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n - toxic + 1))
    chosen = counts.where(F.col("bad") >= max(4.0, toxic / 100)).where(odds >= float(np.log(12)))
    best = chosen.orderBy(odds.desc(), "term").limit(LEXICON_SIZE).collect()
    return Lexicon({*INSULTS, *(r["term"] for r in best)})


def dense(text: str, lexicon: Lexicon) -> Column:
    """The features of a text column as a vector; one text at a time is unpacked."""

    @F.arrow_udf("array<double>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array((features(t.as_py(), lexicon) for t in texts), pa.list_(pa.float64()))

    return array_to_vector(counted(text))


def fit(docs: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled documents; the result adds ``score`` to a table with ``text``.

    ``labels`` has ``doc_id, toxic`` (0 or 1).  At most ``LABELLED_ROWS``
    labelled documents outside the held-out third are used.  Each class is dealt
    evenly to the lexicon, the trees and the calibration; a class with fewer
    rows than ``PARTS`` serves all three whole.  Only without any row of one of
    the classes is nothing learned: the score is then 1 for a text with an
    insult and 0 for others.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    ids = labelled.sample(labels, "toxic", LABELLED_ROWS, FOLDS, TEST_FOLD)
    known = scratch.save(labelled.with_texts(ids, docs), "labelled")
    sizes = dict(known.groupBy("label").count().collect())
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    known = scratch.save(known.drop("part").withColumn("part", (F.row_number().over(order) - 1) % PARTS), "dealt")
    scarce = [label for label, n in sizes.items() if n < PARTS]

    def share(rows: DataFrame, parts: range) -> DataFrame:
        return rows.where(F.col("part").isin(*parts) | F.col("label").isin(scarce))

    lexicon = learn_lexicon(share(known, LEXICON_PARTS))
    if len(sizes) < 2:
        insulting = F.udf(lambda t: float(features(t, lexicon)[0] > 0), "double", useArrow=True)
        return lambda rows: rows.withColumn("score", insulting("text"))
    rest = share(known, range(LEXICON_PARTS.stop, PARTS)).repartition(4, "doc_id")
    rest = scratch.save(rest.select("part", "label", dense("text", lexicon).alias("vector")), "features")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1)
    model = trees.fit(share(rest, TREE_PARTS))

    def raw(rows: DataFrame) -> DataFrame:
        return computed_once(model.transform(rows), raw=vector_to_array("probability")[1])

    curve = labelled.Isotonic(raw(share(rest, CURVE_PARTS)).select("raw", "label"))

    def score(rows: DataFrame) -> DataFrame:
        added = raw(rows.select(F.struct("*").alias("row"), dense("text", lexicon).alias("vector")))
        return added.select(*[F.col("row")[c].alias(c) for c in rows.columns if c != "score"], curve.column("raw").alias("score"))

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is toxic: ``doc_id``, ``score`` and ``predicted``.

    Null and empty texts are scored as texts without words; repeated rows stay
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    scored = fit(docs, labels)(tables.texts(docs)).select("doc_id", "score")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole document table, with the rows held out from learning marked."""
    scored = toxicity(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"))
    out = labelled.held_out(F.col("doc_id"), FOLDS, TEST_FOLD)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")
