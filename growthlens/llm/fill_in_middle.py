"""Rearrange texts so that a model learns to fill in their middle, and restore them.

A text is cut into prefix, middle and suffix, and the middle moves to the end. No task joins a
whole text for that: the parts travel as pieces keyed by document and place in the output. One
shuffle by document and a sort within its partitions bring them into order, where they stream
into the output, or into its digest. Restoring sorts the same partitions again, by the places that
the marks in the output tell.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.batches import text_slices
from growthlens.llm.words import text_bytes

#: What stands before the prefix, the suffix and the middle in an output.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Units that a piece holds at most.
PIECE_UNITS = 20_000
_PER_PART = 1 << 40

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

_ABOUT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long")
_PIECES = f"row long, place long, piece binary, {_ABOUT}"


def _choices(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the seed and the document's id alone."""
    text = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(text.encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def _pieces(text: bytes, units: np.ndarray, choices: list[int], plain: int, swapped: int):
    """The form of a text, the units before its middle and suffix, and its pieces in output order.

    `units` holds the byte at which each unit begins, and the text's length.
    """
    n = len(units) - 1
    first, second = sorted(choice % (n + 1) for choice in choices[:2])
    if not text or choices[2] % 100 >= 100 - plain or any(
            mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        form, parts = "plain", [(b"", 0, n)]
    else:
        prefix, suffix = (PREFIX, 0, first), (SUFFIX, second, n)
        form = "spm" if choices[3] % 100 < swapped else "psm"
        parts = [*((suffix, prefix) if form == "spm" else (prefix, suffix)),
                 (MIDDLE, first, second)]
    pieces = []
    for mark, lo, hi in parts:
        for at in range(lo, max(hi, lo + 1), PIECE_UNITS):
            pieces.append(mark + text[units[at]:units[min(at + PIECE_UNITS, hi)]])
            mark = b""
    return form, first, second, pieces


def _cut(seed: int, plain: int, swapped: int):
    def run(batches):
        for batch in text_slices(batches):
            data, starts = text_bytes(batch.column("text"))
            letter, char = _LETTER[data], (data & 0xC0) != 0x80
            begins = char.copy()
            begins[1:] &= ~(letter[1:] & letter[:-1])
            begins[starts[:-1][np.diff(starts) > 0]] = True
            units = np.flatnonzero(begins)
            of_text = np.searchsorted(units, starts)
            whole, rows = data.tobytes(), []
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()
            for i, (lo, hi) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                own = np.r_[units[of_text[i]:of_text[i + 1]] - lo, hi - lo]
                form, first, second, pieces = _pieces(whole[lo:hi], own, _choices(ids[i], seed),
                                                      plain, swapped)
                chars = [None, None] if form == "plain" else [
                    int(np.count_nonzero(char[lo + own[a]:lo + own[b]]))
                    for a, b in ((0, first), (first, second))]
                about = (ids[i], len(own) - 1, form, *chars)
                for place, piece in enumerate(pieces):
                    rows.append((keys[i], place, piece, *(about if place == 0 else [None] * 5)))
            yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int64(),
             pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 8
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds)],
        ["row", "place", "piece", "doc_id", "n", "form", "prefix_chars", "middle_chars",
         "output"][:len(columns)])


class _Text:
    """Gathers pieces into a text, with the methods of a digest."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.update = self.pieces.append

    def digest(self) -> bytes:
        return b"".join(self.pieces)


def _assemble(sink, restore: bool):
    """Stream sorted pieces into outputs.

    With `restore`, every piece is passed on with its place in the original text, which follows
    from the marks in the output and from nothing else.
    """
    turns = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def run(batches):
        row = about = output = None
        for batch in batches:
            found = []
            for key, place, piece, *own in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if about:
                        found.append((row, -1, None, *about, output.digest()))
                    row, about, output, turn = key, own, sink(), 0
                output.update(piece)
                if restore:
                    if about[2] != "plain" and piece[:3] in turns:
                        turn, piece = turns[piece[:3]], piece[3:]
                    found.append((key, turn * _PER_PART + place, piece, *[None] * 6))
            if found:
                yield _batch(found)
        if about:
            yield _batch([(row, -1, None, *about, output.digest())])
    return run


def _restore(sink):
    def run(batches):
        about = text = None
        for batch in batches:
            found = []
            for place, piece, *own in zip(*(column.to_pylist() for column in batch.columns[1:])):
                if place < 0:
                    if about:
                        found.append((*about, text.digest()))
                    about, text = own, sink()
                else:
                    text.update(piece)
            if found:
                yield _restored(found)
        if about:
            yield _restored([(*about, text.digest())])
    return run


def _restored(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"])


def _sorted_pieces(docs: DataFrame, seed: int, plain: int, swapped: int) -> DataFrame:
    keyed = docs.select(F.monotonically_increasing_id().alias("row"),
                        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (keyed.mapInArrow(_cut(seed, plain, swapped), _PIECES)
            .repartition("row").sortWithinPartitions("row", "place"))


def move_middles(docs: DataFrame, seed: int = 1, plain: int = 10, swapped: int = 20) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output``, one row per row of `docs`.

    A unit is a run of letters A to Z of either case, or any other single character; `n` counts
    them. Where a text is cut depends on `seed` and ``doc_id`` alone; a null id counts as an empty
    one. The form is ``psm`` (prefix, suffix, middle, each behind its mark), for `swapped` per
    cent ``spm`` (suffix first), and for `plain` per cent ``plain``: the text as it is. Empty and
    null texts and those that hold a mark themselves are plain; they have no lengths.
    """
    return (_sorted_pieces(docs, seed, plain, swapped)
            .mapInArrow(_assemble(_Text, False), _PIECES + ", output binary")
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                    F.col("output").cast("string")))


def round_trip(docs: DataFrame, seed: int = 1, plain: int = 10, swapped: int = 20,
               digests: bool = False) -> DataFrame:
    """The columns of `move_middles` and ``restored``, the text rebuilt from output and form.

    With `digests`, both columns hold the text's SHA-256 digest in binary, and no task ever
    holds a whole text behind the shuffle.
    """
    sink = hashlib.sha256 if digests else _Text
    return (_sorted_pieces(docs, seed, plain, swapped)
            .mapInArrow(_assemble(sink, True), _PIECES + ", output binary")
            .sortWithinPartitions("row", "place")
            .mapInArrow(_restore(sink), _ABOUT + ", output binary, restored binary"))


def middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document with its middle moved, and of the text restored from that."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(docs, digests=True).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.lower(F.hex("output")).alias("output_sha256"),
        F.lower(F.hex("restored")).alias("restored_sha256"))
