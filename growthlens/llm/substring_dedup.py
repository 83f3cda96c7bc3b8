"""Passages that an earlier document already has, found with FM-indexes over shards of text.

Every run of `length` words has an anchor: the few words within it whose hash is smallest.
Equal runs have equal anchors, so a run is only ever compared with the runs around the same
anchor. The stretch of text around each anchor is sent to the shard of that anchor, where an
FM-index of the shard's distinct stretches gives, for each run, all its occurrences and so
the first document that has it. Anchors that occur once in the corpus are left out before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.fm_index import RunIndex
from growthlens.llm.storage import RunFolder
from growthlens.llm.words import find_words, hash_runs, hash_words, mix, text_bytes

#: Most bits of the filter of repeated anchors that is sent to every executor (128 MB). A fuller
#: filter lets more anchors through that occur once; it never holds one back.
FILTER_BITS = 1 << 30
_SLICES = 64
_TEXTS_AT_ONCE = 2000
#: Words in one FM-index; stretches around one anchor stay together.
INDEX_WORDS = 400_000


def _anchor_size(length: int) -> int:
    return max(1, min(4, length // 3))


def _stretches(column: pa.Array, length: int):
    """Anchors of all runs: hash, text, first run and number of runs that share the anchor."""
    data, starts = text_bytes(column)
    begin, end, before = find_words(data, starts)
    hashes = hash_words(data, begin, end)
    size = _anchor_size(length)
    grams = hash_runs(hashes, size)
    runs = len(hashes) - length + 1
    none = np.zeros(0, np.int64)
    if runs <= 0:
        return data, begin, end, before, none.view(np.uint64), none, none, none
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    inside = np.flatnonzero(text[:runs] == text[length - 1:])
    choices = length - size + 1
    at = np.arange(runs)
    least = at.copy()
    for step in range(1, choices):
        least = np.where(grams[at + step] < grams[least], at + step, least)
    least = least[inside]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(inside) > 1)][:len(least)])
    count = np.diff(np.r_[new, len(least)])
    first = inside[new]
    return data, begin, end, before, grams[least[new]], text[first], first, count


def _anchors(length: int):
    """Each anchor once per part of a partition, and whether several texts there have it."""
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                _, _, _, _, anchor, text, _, _ = _stretches(
                    whole.column(0).slice(at, _TEXTS_AT_ONCE), length)
                order = np.lexsort((text, anchor))
                anchor, text = anchor[order], text[order]
                new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][:len(anchor)])
                if len(new):
                    last = np.r_[new[1:], len(anchor)] - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[new].view(np.int64)), pa.array(text[new] != text[last])],
                        ["anchor", "several"])
    return run


def _fill(bits: int):
    def run(batches):
        """One part of the filter; its rows are those of one slice."""
        marks: dict[int, np.ndarray] = {}
        for batch in batches:
            spot = _spot(batch.column(0).to_numpy().view(np.uint64), bits)
            part = spot // (bits // _SLICES)
            for k in np.unique(part).tolist():
                mark = marks.setdefault(k, np.zeros(bits // _SLICES // 8, dtype=np.uint8))
                own = spot[part == k] % (bits // _SLICES)
                np.bitwise_or.at(mark, own >> 3, (1 << (own & 7)).astype(np.uint8))
        for k, mark in marks.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()),
                                              pa.array([mark.tobytes()], pa.binary())],
                                             ["slice", "marks"])
    return run


def _spot(anchor: np.ndarray, bits: int) -> np.ndarray:
    return (mix(anchor) & np.uint64(bits - 1)).astype(np.int64)


def _repeated_filter(anchors: DataFrame) -> np.ndarray:
    """A bit per hash value of the anchors; its size is bounded by FILTER_BITS."""
    many = anchors.count()
    bits = 1 << 16
    while bits < min(16 * many, FILTER_BITS):
        bits *= 2
    rows = (anchors.repartition(_SLICES, F.expr(f"anchor & {_SLICES - 1}"))
            .mapInArrow(_fill(bits), "slice int, marks binary"))
    marks = np.zeros(bits // 8, dtype=np.uint8)
    width = len(marks) // _SLICES
    for row in rows.toLocalIterator():
        marks[row["slice"] * width:(row["slice"] + 1) * width] |= np.frombuffer(row["marks"],
                                                                                np.uint8)
    return marks


def _cut_out(length: int, marks):
    """Rows (anchor, doc, first, words): the text around each anchor that may be repeated."""
    def run(batches):
        table = marks.value
        for whole in batches:
            docs = whole.column(0).to_numpy()
            for start in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                data, begin, end, before, anchor, text, first, count = _stretches(
                    whole.column(1).slice(start, _TEXTS_AT_ONCE), length)
                spot = _spot(anchor, len(table) * 8)
                keep = np.flatnonzero((table[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1)
                anchor, text, first, count = (x[keep] for x in (anchor, text, first, count))
                raw = memoryview(data)
                for lo in range(0, len(keep), 50_000):
                    part = slice(lo, lo + 50_000)
                    words = [bytes(raw[a:b]) for a, b in zip(
                        begin[first[part]].tolist(),
                        end[first[part] + count[part] + length - 2].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[part].view(np.int64)), pa.array(docs[start + text[part]]),
                         pa.array((first - before[text])[part]), pa.array(words, pa.binary())],
                        ["anchor", "doc", "first", "words"])
    return run


def _repeats(doc: np.ndarray, first: np.ndarray, words: pa.Array, length: int):
    """Word ranges (doc, from, to) whose runs also occur in a document of smaller id."""
    distinct = words.dictionary_encode()
    which = distinct.indices.to_numpy()
    earliest = np.full(len(distinct.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, doc)
    data, starts = text_bytes(distinct.dictionary)
    begin, end, before = find_words(data, starts)
    _, codes = np.unique(hash_words(data, begin, end), return_inverse=True)
    texts = len(before) - 1
    owner = np.repeat(np.arange(texts), np.diff(before))
    place = np.arange(len(codes)) + owner
    spaced = np.zeros(len(codes) + texts, dtype=np.int64)
    spaced[place] = codes + 1
    holder = np.repeat(np.arange(texts), np.diff(before) + 1)
    runs = np.diff(before) - length + 1
    at = np.repeat(before[:-1] + np.arange(texts), runs) + _count_up(runs)

    index = RunIndex(spaced, length)
    low, _ = index.search(at)
    # Ranges of different runs don't overlap, so each is known by its lower end.
    ranges, which_range = np.unique(low, return_inverse=True)
    holder = earliest[holder]
    least = np.full(len(ranges), np.iinfo(np.int64).max)
    np.minimum.at(least, which_range, holder[at])
    least = least[which_range]

    offset = np.r_[0, np.cumsum(runs)]
    mine = runs[which]
    run = _count_up(mine)
    row = np.repeat(np.arange(len(which)), mine)
    hit = least[offset[which[row]] + run] < doc[row]
    row, run = row[hit], run[hit]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (np.diff(run) > 1)][:len(row)])
    last = np.r_[new[1:], len(row)] - 1 if len(new) else new
    return doc[row[new]], first[row[new]] + run[new], first[row[new]] + run[last] + length


def _count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) - np.repeat(total - sizes, sizes)


def _search(length: int):
    """Index and search the stretches of a shard, a bounded number of words at a time."""
    def close(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        doc, begin, end = _repeats(table["doc"].to_numpy(), table["first"].to_numpy(),
                                   table["words"].combine_chunks(), length)
        if len(doc):
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)],
                                             ["doc", "begin", "end"])

    def run(batches):
        held, words = [], 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            if held and words > INDEX_WORDS:
                # Cut where a new anchor begins.
                previous = held[-1].column(0)[-1].as_py()
                cut = int(np.argmax(anchor != previous)) if (anchor != previous).any() else -1
                if cut >= 0:
                    if cut:
                        held.append(batch.slice(0, cut))
                    yield from close(held)
                    held, words, batch = [], 0, batch.slice(cut)
            held.append(batch)
            begin, _, _ = find_words(*text_bytes(batch.column("words")))
            words += len(begin)
        if held:
            yield from close(held)
    return run


def repeated_ranges(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Word ranges ``doc, begin, end`` covered by runs that a document of smaller id has too.

    Ranges of one document may touch or overlap. Null, blank and short texts have none.
    """
    spark: SparkSession = docs.sparkSession
    folder = RunFolder(spark, "substring-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"),
                        F.col(text_col).cast("string").alias("text"))
    anchors = (texts.select("text").mapInArrow(_anchors(length), "anchor long, several boolean")
               .groupBy("anchor").agg(F.count("*").alias("n"), F.max("several").alias("several"))
               .where("n > 1 or several").select("anchor"))
    marks = spark.sparkContext.broadcast(_repeated_filter(folder.keep(anchors, "anchors")))
    return (texts.mapInArrow(_cut_out(length, marks),
                             "anchor long, doc long, first long, words binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_search(length), "doc long, begin long, end long"))


def _without(batches):
    """Texts without the words in the given ranges; columns text, ranges."""
    for whole in batches:
        for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
            batch = whole.slice(at, _TEXTS_AT_ONCE)
            column = batch.column("text")
            data, starts = text_bytes(column)
            begin, _, before = find_words(data, starts)
            texts, removed = column.to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                if not ranges:
                    continue
                lo, hi = int(before[i]), int(before[i + 1])
                change = np.zeros(hi - lo + 1, np.int32)
                spans = np.array([(r["begin"], r["end"]) for r in ranges])
                np.add.at(change, spans[:, 0], 1)
                np.add.at(change, spans[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                removed[i] = gone.sum()
                # A word goes with the white space after it.
                edges = np.r_[begin[lo:hi], starts[i + 1]].tolist()
                flips = np.flatnonzero(np.diff(np.r_[1, gone, 1]))
                raw = memoryview(data)
                kept = [raw[starts[i]:edges[0]]]
                kept += [raw[edges[a]:edges[b]] for a, b in zip(flips[0::2], flips[1::2])]
                texts[i] = b"".join(kept).decode()
            out = {name: batch.column(name) for name in batch.schema.names if name != "ranges"}
            out["text"] = pa.array(texts, pa.string())
            out["n_words"], out["n_removed"] = pa.array(np.diff(before)), pa.array(removed)
            yield pa.RecordBatch.from_pydict(out)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut out of each text all words covered by runs of `length` words of an earlier document.

    Returns ``doc_id, text, n_words, n_removed``. The first document with a passage keeps it.
    Words are runs of bytes other than ASCII white space, compared as they are. Runs are judged
    on the texts given, not on what is left of them. Null texts stay null, with no words.
    """
    ranges = (repeated_ranges(docs, length, id_col, text_col).groupBy("doc")
              .agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    return (texts.join(ranges, texts["doc_id"] == ranges["doc"], "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(_without, "doc_id long, text string, n_words long, n_removed long"))


def _digest(batches):
    for batch in batches:
        digests = [hashlib.sha256(b" ".join((text.as_buffer().to_pybytes() if text.is_valid else b"")
                                            .split())).hexdigest() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), batch.column("n_removed"),
             pa.array(digests)], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words left without 13-word passages of earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs, 13).mapInArrow(
        _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
