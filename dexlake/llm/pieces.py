"""Texts as token ids of a SentencePiece model, and back.

Such a model writes each space as a marker.  Where no piece has a marker after
another character, none crosses from one marked word into the next, so a text's
ids are those of its words in a row.  Each task keeps a table of the distinct
words that it has met: the library segments a word once, and its ids are joined
back to every place where it stands.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dexlake.llm import tables

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
# Words that a task remembers, and bytes of text that it splits at a time; a longer text is split alone.
REMEMBERED, AT_ONCE = 200_000, 4 << 20


def words_stand_alone(model: SentencePieceProcessor) -> bool:
    """Whether spaces become markers, one more stands before each text, and no piece has one after another character."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces) and model.encode("a  a", out_type=str) == model.encode(
        "a", out_type=str
    ) + model.encode(" a", out_type=str)


class WordTable(dict):
    """Ids of the words met so far, as bytes.  A word lacks its first marker, and may begin with more of them as spaces."""

    def __init__(self, model: SentencePieceProcessor):
        super().__init__()
        self.model, self.apart = model, words_stand_alone(model)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text that is neither null nor empty."""
        if not self.apart:
            return pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        runs = [pc.match_substring(texts, "  "), pc.match_substring(texts, MARKER), pc.starts_with(texts, " ")]
        if not any(pc.any(found).as_py() for found in runs):
            return pc.split_pattern(texts, " ")
        # Of several spaces the first ends a word and the others belong to the next one.
        texts = pc.replace_substring(texts, MARKER, " ")
        return pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", rf"\1{MARKER}"), MARKER)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
        split = self._split(texts.filter(filled))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in distinct if w not in self]
        self.update(zip(new, (array("i", ids).tobytes() for ids in self.model.encode(new, num_threads=1)), strict=True))
        if "" in self:  # a marker alone, after a text's last word
            self[""] = array("i", [self.model.piece_to_id(MARKER)]).tobytes()
        found = [self[w] for w in distinct]
        starts = np.cumsum([0, *map(len, found)]) // 4
        table = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), np.frombuffer(b"".join(found), np.int32))
        placed = table.take(words.indices)
        ends = np.zeros(len(texts) + 1, np.int64)
        ends[1:][filled.to_numpy(False)] = pc.list_value_length(split).to_numpy()
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(np.cumsum(ends))), placed.values)


def _parts(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``AT_ONCE`` of their ``sizes`` at a time, or one row."""
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy())
    borders = np.flatnonzero(np.diff(total // AT_ONCE)) + 1
    for start, end in zip([0, *borders], [*borders, len(total)], strict=True):
        yield batch.slice(start, end - start)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, without ids for begin and end.

    ``model`` is the path of a model file, read where the job is started.  The
    ids are those that the library gives for the whole text, however long.
    Null and empty texts have none; repeated rows stay rows, and columns other
    than ``doc_id`` and ``text`` are left out.
    """
    data = Path(model).read_bytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(SentencePieceProcessor(model_proto=data))
        for batch in batches:
            for part in _parts(batch, pc.binary_length(batch.column(1))):
                yield pa.RecordBatch.from_arrays([part.column(0), table.ids(part.column(1))], ["doc_id", "ids"])

    return tables.texts(docs).mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of token ids: ``doc_id`` and ``text``, next to the ``ids``; null ids give an empty text."""
    data = Path(model).read_bytes()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=data)
        for batch in batches:
            for part in _parts(batch, pc.list_value_length(batch.column(1))):
                texts = [pieces.decode(ids.as_py() or []) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digests of the ids of the whole document table, and of the texts that they decode to.

    ``folder`` holds the model file; by default the environment variable ``TOKENIZER_DIR`` names it.
    """
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode(encode(tables.read(spark, root, "documents"), model), model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
