"""Steps of the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from dexlake.llm import near_dedup
from tests.llm.test_documents import edited, table, texts


def test_near_duplicates_from_four_fifths(spark):
    base = texts(11, 2, 100)
    # Two changed words leave 86 of 106 shingles shared (0.81), three leave 81 of 111 (0.73).
    near, far = edited(edited(base[0], 20), 60), edited(edited(edited(base[1], 20), 50), 80)
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, [base[0], near, base[1], far]), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95])
def test_bands_miss_one_pair_in_a_million(percent):
    bands, rows = near_dedup.banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_rows_without_or_with_shared_ids(spark):
    base = texts(12, 6, 40)
    # Ids and texts made up for the test: 1 is shared by different texts, and some ids are missing.
    rows = [(1, base[0]), (1, base[1]), (2, base[1]), (None, base[2]), (None, base[3]), (0, base[0]), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = lambda df: sorted((str(r["doc_id"]), r["text"]) for r in df.collect())
    unique = [("0", base[0]), ("1", base[1]), ("3", ""), ("None", base[2]), ("None", base[3])]
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted(unique)

    root = tempfile.mkdtemp(prefix="dexlake-run-")
    spark.createDataFrame([(1, base[0]), (2, base[2])], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    clean = [("1", base[1]), ("2", base[1]), ("3", ""), ("3", ""), ("None", base[3])]
    assert found(corpus_pipeline.drop_contaminated(spark, docs, root)) == sorted(clean)

    # The mix takes half as many words again as there are, so every document with words is in it.
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert found(mixed) == sorted((str(i), t) for i, t in rows if t)
