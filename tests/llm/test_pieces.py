"""Token ids by distinct words against the SentencePiece library on whole texts."""

from __future__ import annotations

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor

from dexlake.llm import pieces, tables
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
ODD = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "a  b", "a▁ b", "▁a", "a ▁ b▁", "\n x \n", "\0", "é" * 50, "日本語 です 🙂",
    "<s> </s> [INST] <unk>", "x" * 5000, "ﬁ ½ é", "one  two " * 4000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_round_trip(spark, library):
    rows = [*enumerate(ODD), (0, "a row with the id of another"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in rows], "doc_id long, text string, ids array<int>").repartition(3)
    found = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    want = [(i, ids := library.encode(t or ""), library.decode(ids)) for i, t in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert pieces.encode(docs.limit(0), MODEL).count() == 0


def test_pieces_that_cross_words(library):
    class Crossing:
        def __getattr__(self, name):
            return getattr(library, name)

        def id_to_piece(self, i):
            return "a▁b"

    assert pieces.words_stand_alone(library) and not pieces.words_stand_alone(Crossing())


def test_digests_of_the_document_table(spark, odd, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in tables.texts(tables.read(spark, odd, "documents")).collect():
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    found = [tuple(r) for r in pieces.encoded_documents(spark, odd).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, want))
