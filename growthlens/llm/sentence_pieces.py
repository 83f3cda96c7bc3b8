"""SentencePiece encoding through a table of distinct words, and decoding.

The model writes every space as a marker. No piece of its vocabulary has a marker behind another
character, so no merge reaches from one marked word into the next: a text's ids are those of its
marked words in a row. Each part of the corpus gets a table of its distinct marked words; every
one is segmented once, and its ids are joined back to all places where it stands.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.batches import text_slices

#: The character that the library writes for a space.
MARK = "▁"


class PieceModel:
    """A SentencePiece model that encodes Arrow columns of texts and decodes columns of ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Words can be segmented apart if no piece crosses a marker and texts are read as they are.
        probe = " ﬁ  ½　x "
        self.apart = (not any(MARK in piece.lstrip(MARK) for piece in pieces)
                      and self.library.normalize(probe) == MARK + probe.replace(" ", MARK))
        # What a space before nothing, or before another space, adds to a text.
        self.lone_mark = self.library.encode("a ")[len(self.library.encode("a")):]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; null and empty texts have none."""
        texts = texts.fill_null("")
        if self.apart:
            words = self._marked_words(texts)
        else:
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
        table = words.flatten().dictionary_encode()
        found = self.library.encode(table.dictionary.to_pylist(), num_threads=1)
        if self.apart:
            found = [ids or self.lone_mark for ids in found]
        # An empty text has one word without ids, not a lone marker.
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        which = table.indices.to_numpy().copy()
        which[starts[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = len(found)
        found.append([])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = pa.array([np.asarray(one, np.int32).tobytes() for one in found], pa.large_binary())
        ends = np.r_[0, np.cumsum(sizes[which])]
        joined = ids.take(pa.array(which)).buffers()[2]
        values = np.frombuffer(joined or b"", np.int32)[:ends[-1]]
        return pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(values))

    def _marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Each text's words without the marker that the library puts before every word.

        Of several spaces in a row, all but the first belong to the word behind them, as do all
        spaces at the beginning of a text.
        """
        texts = pc.replace_substring(texts, MARK, " ")
        texts = pc.binary_join_element_wise(MARK, texts, "")
        texts = pc.replace_substring(texts, "  ", " " + MARK)
        texts = pc.replace_substring(texts, MARK + " ", MARK + MARK)
        return pc.split_pattern(pc.utf8_slice_codeunits(texts, 1), " ")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for; null for null."""
        values, starts = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([self.library.decode(values[lo:hi].tolist()) if valid else None
                         for lo, hi, valid in zip(starts[:-1], starts[1:], ids.is_valid().to_pylist())],
                        pa.string())


def _encode(model, decode: bool):
    def run(batches):
        pieces = PieceModel(model.value)
        for batch in text_slices(batches):
            ids = pieces.encode(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decode:
                columns["decoded"] = pieces.decode(ids)
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _decode(model):
    def run(batches):
        pieces = PieceModel(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "decoded": pieces.decode(batch.column("ids"))})
    return run


def _load(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id, ids``: the ids of every whole text, as the library gives them.

    There are no ids for begin and end; a null text has no ids. With `decode`, a column
    ``decoded`` holds the text that the ids stand for, made in the same pass. Every row of `docs`
    gives one row, repeated and null ids of documents included.
    """
    columns = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encode(_load(docs.sparkSession, model_file), decode), columns)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, decoded``: the text that each row's ``ids`` stand for; null for null."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(_load(encoded.sparkSession, model_file)), "doc_id long, decoded string")


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(docs, model_path(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
