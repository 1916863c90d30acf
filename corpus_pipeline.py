"""From raw documents to a training mix, in five steps over the whole table.

Each step takes the documents that the one before kept.  ``run`` writes every
step's result to the shared folder and goes on from there, so a failure costs
one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake.llm import decontaminate, mixing, near_dedup, personal_data, tables, toxicity
from dexlake.llm.scratch import Scratch

# Hundredths of their shingles that two documents share at least to count as near-duplicates.
SIMILAR = 80


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, written once with a unique ``key`` per row: ids may be missing or shared by different texts."""
    docs = docs.select(tables.DOCUMENT_COLUMNS).withColumn("key", F.monotonically_increasing_id())
    return Scratch(spark, "keyed").save(docs, "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    docs = docs.select(tables.DOCUMENT_COLUMNS)
    scored = toxicity.fit(docs, tables.read(spark, root, "labels"))(docs)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(tables.DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and one row of each document."""
    docs = keyed(spark, docs)
    groups = near_dedup.near_duplicates(docs.select(F.col("key").alias("doc_id"), "text"), SIMILAR)
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("component"))
    rows = docs.select("key", "doc_id", F.xxhash64("text").alias("same")).join(groups, "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "same")).alias("first")
    kept = rows.groupBy("component").agg(first).select("first.*")
    # Texts without words are near-duplicates of nothing, but a repeated row is still one document.
    kept = kept.groupBy("doc_id", "same", F.when(F.col("unnamed"), F.col("key")).alias("own")).agg(F.min("key").alias("key"))
    return docs.join(kept, "key", "left_semi").select(tables.DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    docs = keyed(spark, docs)
    texts = docs.select(F.col("key").alias("doc_id"), "text")
    found = decontaminate.contamination(texts, tables.read(spark, root, "benchmark")).where("contaminated")
    return docs.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select(tables.DOCUMENT_COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = personal_data.redact(docs.select(tables.DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of the training mix, with the number of ``copies`` it holds."""
    docs = keyed(spark, docs)
    # The mix draws documents by id; rows without one are drawn by their key.
    named = docs.withColumn("doc_id", F.coalesce("doc_id", "key"))
    taken = mixing.mix(mixing.sized(named, "key")).select("key", mixing.total_copies().alias("copies")).where("copies > 0")
    return docs.join(taken, "key").select(*tables.DOCUMENT_COLUMNS, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the document table of the folder ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = tables.read(spark, root, "documents")
    for name, step in STAGES:
        docs = scratch.save(step(spark, docs, root), name.replace(" ", "-"))
    return docs
