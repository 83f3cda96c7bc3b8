"""SentencePiece ids against the library itself. All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest
import sentencepiece

from growthlens.llm import sentence_pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    rows = [(None, "no id"), (1, None), (2, ""), (3, " "), (4, "   "), (5, "▁"), (6, " a  b   c "),
            (7, "a▁ ▁b"), (8, "line\nline\r\n\tend"), (9, "漢字 👩‍👩‍👧 <s> </s> <0x0A> <unk>"),
            (10, "\x00 ﬁ ½　x\xa0y"), (11, "x" * 50_000), (12, "word and word " * 20_000),
            (13, "twice"), (13, "twice")]
    return rows + [(i, "".join(rng.choices("abé ▁\n漢", k=rng.randint(0, 15))))
                   for i in range(20, 2000)]


def test_ids_equal_the_library(spark, texts, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, ids int")
    path = sentence_pieces.model_path()
    key = lambda row: (row[0] is None, row[0] or 0)
    rows = sorted(map(tuple, sentence_pieces.encode_texts(docs, path, decode=True).collect()), key=key)
    expected = [(i, library.encode(t or "")) for i, t in sorted(texts, key=key)]
    assert rows == [(i, ids, library.decode(ids)) for i, ids in expected]
    again = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, path), path).collect()
    assert sorted(row.decoded for row in again) == sorted(row[2] for row in rows)
    assert sentence_pieces.encode_texts(docs.where("false"), path).count() == 0


def test_parts_of_a_column(texts, library):
    model = sentence_pieces.PieceModel(library.serialized_model_proto())
    column = pa.array([t for _, t in texts])
    for start in (1, 2, 700):
        assert (model.encode(column.slice(start, 300)).to_pylist()
                == [library.encode(t or "") for _, t in texts[start:start + 300]])


def test_models_whose_pieces_cross_words_see_whole_texts(texts, library):
    model = sentence_pieces.PieceModel(library.serialized_model_proto())
    assert model.apart
    model.apart = False
    column = pa.array([t for _, t in texts])
    assert model.encode(column).to_pylist() == [library.encode(t or "") for _, t in texts]
    assert model.decode(pa.array([[], None], pa.list_(pa.int32()))).to_pylist() == ["", None]
