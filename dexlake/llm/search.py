"""The best documents for each text of a query set, by shared words weighted by rarity.

Queries are taken a block at a time.  The words of a block number its
vocabulary; each document is reduced once to its counts of these words.  A
task then turns a tile of documents into a dense matrix of word impacts, and a
BLAS product with the words' weights in the queries gives every score of the
tile.  All values are whole numbers, and no sum within a product reaches 2^53,
so the float64 results are exact; products over more words are added as 64-bit
integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexlake.llm import tables
from dexlake.llm.scratch import Scratch

# Words are runs of letters, digits and characters beyond ASCII; A-Z become lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

BEST = 10
# How much the length of a document counts, in hundredths, and the scale of a word's impact.
LENGTH, SCALE = 75, 1_000_000
# Queries and bytes of their texts in a block, at most; a longer text is a block of its own.
QUERIES, QUERY_BYTES = 512, 1 << 20
# Words and documents in a tile.
WORDS, DOCUMENTS = 4096, 512
EXACT = 2**53


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


class Tile(NamedTuple):
    """Numbers of some words, and rows of a query, a place in ``words`` and the word's weight in the query."""

    words: np.ndarray
    cells: np.ndarray

    def matrix(self, queries: int) -> np.ndarray:
        dense = np.zeros((queries, len(self.words)))
        dense[self.cells[:, 0], self.cells[:, 1]] = self.cells[:, 2]
        return dense


class Block:
    """Some queries, with the numbers of their words and the counts of each."""

    def __init__(self, texts: list[str | None]):
        self.number: dict[bytes, int] = {}
        self.counts = [Counter(self.number.setdefault(t, len(self.number)) for t in terms(text)) for text in texts]

    def tiles(self, weights: list[int]) -> list[Tile]:
        """The weights of all words, cut so that no query's product with a tile of documents reaches 2^53."""
        room = (EXACT - 1) // SCALE
        columns: dict[tuple[int, int], dict[int, int]] = {}
        for query, counts in enumerate(self.counts):
            for word, n in counts.items():
                weight = n * weights[word]
                for part in range(-(-weight // room)):  # one part, but for a word repeated a hundred thousand times
                    columns.setdefault((part, word), {})[query] = min(room, weight - part * room)
        tiles, words, cells, used = [], [], [], Counter()
        for (_, word), own in columns.items():
            if len(words) == WORDS or words and (words[-1] == word or any(used[q] + w > room for q, w in own.items())):
                tiles.append(Tile(np.array(words), np.array(cells)))
                words, cells, used = [], [], Counter()
            cells += [(q, len(words), w) for q, w in own.items()]
            words.append(word)
            used.update(own)
        return [*tiles, Tile(np.array(words), np.array(cells))] if words else tiles


def _blocks(queries: DataFrame) -> Iterator[tuple[list, Block]]:
    """Ids of queries and their block, read one after the other."""
    ids, texts, size = [], [], 0
    for query, text in queries.toLocalIterator():
        if ids and (len(ids) == QUERIES or size + len(text or "") > QUERY_BYTES):
            yield ids, Block(texts)
            ids, texts, size = [], [], 0
        ids.append(query)
        texts.append(text)
        size += len(text or "")
    if ids:
        yield ids, Block(texts)


def _counted(docs: DataFrame, block: Block) -> DataFrame:
    """``doc_id``, number ``n`` of terms, and the block's ``words`` in each document with how ``often`` they occur."""
    number = block.number

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, often = [], [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                known = {number[t]: n for t, n in Counter(own).items() if t in number}
                sizes.append(len(own))
                words.append(list(known))
                often.append(list(known.values()))
            columns = [pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "words", "often"])

    return docs.mapInArrow(counted, "doc_id bigint, n bigint, words array<int>, often array<bigint>")


def _first(scores: np.ndarray, order: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores above 0, of equal ones those with the lowest ``order``."""
    if len(scores) > best:
        least = np.partition(scores, -best)[-best]
        places = np.flatnonzero(scores >= max(least, 1))
    else:
        places = np.flatnonzero(scores > 0)
    return places[np.lexsort((order[places], -scores[places]))][:best]


def _ranked(counted: DataFrame, block: Block, weights: list[int], best: int) -> DataFrame:
    """The ``best`` documents of each query among those of a task: ``query``, ``doc_id``, ``score``."""
    tiles = block.tiles(weights)
    queries, vocabulary = len(block.counts), len(block.number)

    def scores(rows: pa.RecordBatch) -> np.ndarray:
        sizes = rows.column("words").value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(sizes)), sizes)
        word, often = (rows.column(c).flatten().to_numpy() for c in ("words", "often"))
        length = np.repeat(rows.column("length").to_numpy(), sizes)
        impact = (1000 * SCALE * often) // (1000 * often + 8 * length)
        total = np.zeros((queries, len(sizes)), np.int64)
        for tile in tiles:
            place = np.full(vocabulary, -1)
            place[tile.words] = np.arange(len(tile.words))
            here = place[word] >= 0
            impacts = np.zeros((len(tile.words), len(sizes)))
            impacts[place[word[here]], doc[here]] = impact[here]
            total += (tile.matrix(queries) @ impacts).astype(np.int64)
        return total

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * queries
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                rows = batch.slice(start, DOCUMENTS)
                total = scores(rows)
                unnamed = rows.column("doc_id").is_null().to_numpy(False)
                ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
                for q in range(queries):
                    own = _first(total[q], ids, best)
                    found = [np.append(a, b[own]) for a, b in zip(kept[q], (total[q], ids, unnamed), strict=True)]
                    first = _first(found[0], found[1], best)
                    kept[q] = tuple(column[first] for column in found)
        query = np.repeat(np.arange(queries), [len(k[0]) for k in kept])
        score, ids, unnamed = (np.concatenate(column) for column in zip(*kept, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, mask=unnamed), pa.array(score)], ["query", "doc_id", "score"])

    return counted.mapInArrow(ranked, "query int, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores the sum, over the query's terms with repeats, of the
    term's weight, ``floor(1000 ln((2N + 2) / (2 df + 1)))``, times its impact,
    which grows with its share of the document's terms.  Equal scores follow by
    ``doc_id``, without one last.  Documents that share no term with a query are
    not listed for it, so a null or empty text finds nothing and is not found.
    Each row of ``queries`` is ranked by itself, also where ids repeat.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    docs, found = tables.texts(docs), []
    for i, (ids, block) in enumerate(_blocks(queries.select("item_id", F.col("text").cast("string")))):
        counted = scratch.save(_counted(docs, block), f"counted-{i}")
        named, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = [0] * len(block.number)
        for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # the block's vocabulary
            weights[word] = math.floor(1000 * math.log((2 * named + 2) / (2 * n + 1)))
        relative = F.expr(f"cast(({LENGTH} * cast(n as decimal(19,0)) * {named}) div {max(total, 1)} as bigint)")
        sized = counted.where(F.size("words") > 0).withColumn("length", F.lit(100 - LENGTH) + relative)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        top = _ranked(sized, block, weights, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found.append(scratch.save(top.join(names, "query").select("item_id", "rank", "doc_id", "score"), f"found-{i}"))
    if not found:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return spark.read.schema(found[0].schema).parquet(*[f"{scratch.path}/found-{i}" for i in range(len(found))])


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item, over the whole document table."""
    return search(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
