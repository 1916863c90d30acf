"""Ranked search against a plain version in Python integers, on tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from dexlake.llm import search, tables

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, best=10):
    docs = [(i, Counter(own), len(own)) for i, own in ((i, terms(t)) for i, t in docs)]
    named, total = sum(n > 0 for *_, n in docs), sum(n for *_, n in docs)
    holders = Counter(t for _, counts, _ in docs for t in counts)
    out = []
    for item, text in queries:
        asked = Counter(terms(text))
        scores = []
        for i, counts, n in docs:
            score = 0
            for term in asked.keys() & counts.keys():
                weight = math.floor(1000 * math.log((2 * named + 2) / (2 * holders[term] + 1)))
                length = 25 + (75 * n * named) // total
                score += asked[term] * weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 8 * length))
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, score int").repartition(5)
    return sorted(map(tuple, search.search(docs, spark.createDataFrame(queries, "item_id int, text string")).collect()), key=str)


def test_same_rows_as_plain_search(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "ab_c", "Don't"]
    text = lambda n: draw.choice(" ,\n").join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(1500)]
    docs += [(2000 + i, "W1 w2 w3") for i in range(1200)]  # many equal scores
    docs += [(None, "w1 w2"), (3500, None), (3501, ""), (3502, "..."), (3, "w1 w1"), (3503, "long " * 50_000)]
    queries = [(i, text(20)) for i in range(30)] + [(30, "w1 w2 w2"), (31, None), (32, ""), (33, "unheard"), (None, "w5"), (0, "long")]
    assert found(spark, docs, queries) == expected(docs, queries)


def test_queries_beyond_one_product_and_one_block(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 2)
    # Half a million repeats of a rare word weigh more than one exact product can hold.
    docs = [(i, f"rare{i} common") for i in range(3000)]
    queries = [(1, "rare7 " * 1_600_000 + "common"), (2, "rare8 common"), (3, "common"), (4, "rare9")]
    assert len(search.Block([queries[0][1]]).tiles([8000, 1])) > 1
    assert found(spark, docs, queries) == expected(docs, queries)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == []


def test_odd_tables(spark, odd):
    docs, items = (tables.read(spark, odd, t) for t in ("documents", "benchmark"))
    want = expected([tuple(r) for r in tables.texts(docs).collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, search.benchmark_documents(spark, odd).collect()), key=str) == want
