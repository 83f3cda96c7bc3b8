"""Benchmark items that leaked into documents: MinHash containment search by size.

A short item hardly changes the signature of a whole document, so items are partitioned by
their number of shingles, and for each partition the documents are read in windows of a size
that fits its items. An item and a window are a candidate if their signatures (the smallest
hash per bin) agree anywhere; then the item's shingles are counted exactly in the document.
Items of very few shingles could be missed by signatures, so theirs are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.words import find_words, hash_runs, hash_words, mix, shingles, text_bytes

#: Bins of a signature: one hash function, split by its top bits.
BINS = 64
#: Characters of benchmark text sent to the executors at once. Larger benchmarks are searched
#: for in several passes over the documents, so no item is left out.
ITEMS_AT_ONCE = 16_000_000
#: Items of up to so many shingles are found by any one of them instead of by signatures.
FEW_SHINGLES = 8
_TEXTS_AT_ONCE = 1000
_NOTHING = np.iinfo(np.uint64).max
_LOW = np.uint64((1 << 20) - 1)


def _sorted_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys in order, the item of each, and which low bits occur among them."""
    order = np.argsort(keys, kind="stable")
    known = np.zeros(1 << 20, dtype=bool)
    known[(keys & _LOW).astype(np.int64)] = True
    return keys[order], owners[order], known


def _look_up(values: np.ndarray, keys: np.ndarray, owners: np.ndarray,
             known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all values that are keys, once for each item with that key, and the items."""
    maybe = np.flatnonzero(known[(values & _LOW).astype(np.int64)])
    lo = np.searchsorted(keys, values[maybe], side="left")
    many = np.searchsorted(keys, values[maybe], side="right") - lo
    item = owners[np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())]
    return np.repeat(maybe, many), item


def index_items(ids: list[int], texts: list[str | None], size: int) -> SimpleNamespace:
    """Signatures of one batch of benchmark items, partitioned by size."""
    values, starts = shingles(pa.array(texts, pa.string()), size)
    sizes = np.diff(starts)
    widths = np.maximum(8, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    few = sizes[owner] <= FEW_SHINGLES
    partitions = []
    for width in np.unique(widths[sizes > FEW_SHINGLES]).tolist():
        keys, owners = [], []
        for item in np.flatnonzero((widths == width) & (sizes > FEW_SHINGLES)).tolist():
            scrambled = mix(values[starts[item]:starts[item + 1]])
            least = np.full(BINS, _NOTHING)
            np.minimum.at(least, (scrambled >> np.uint64(58)).astype(np.int64), scrambled)
            keys.append(least[least != _NOTHING])
            owners.append(np.full(len(keys[-1]), item))
        partitions.append((width, *_sorted_keys(np.concatenate(keys), np.concatenate(owners))))
    return SimpleNamespace(ids=np.array(ids, np.int64), values=values, starts=starts, sizes=sizes,
                           words=size, few=_sorted_keys(values[few], owner[few]),
                           partitions=partitions)


def window_signatures(runs: np.ndarray, width: int) -> np.ndarray:
    """Signatures of windows of two neighbouring blocks of `width` shingles.

    Any stretch of up to `width` shingles lies within one window.
    """
    blocks = np.full((len(runs) // width + 2, BINS), _NOTHING)
    scrambled = mix(runs)
    np.minimum.at(blocks.reshape(-1), np.arange(len(runs)) // width * BINS
                  + (scrambled >> np.uint64(58)).astype(np.int64), scrambled)
    return np.minimum(blocks[:-1], blocks[1:])


def find_items(column: pa.Array, index: SimpleNamespace, percent: int) -> Iterator[tuple]:
    """(text number, item id, item shingles, shingles found) for all leaked items."""
    data, starts = text_bytes(column)
    begin, end, before = find_words(data, starts)
    hashes = hash_words(data, begin, end, lower=True)
    runs = hash_runs(hashes, index.words)
    # Shingles may run across texts here; the exact count below is within one text.
    place, item = _look_up(runs, *index.few)
    candidates = [np.unique(np.stack([np.searchsorted(before, place, side="right") - 1, item], 1),
                            axis=0)]
    for width, *signed in index.partitions:
        # So may windows.
        place, item = _look_up(window_signatures(runs, width).reshape(-1), *signed)
        window = place // BINS
        first = np.searchsorted(before, window * width, side="right") - 1
        last = np.searchsorted(before, np.minimum((window + 2) * width, len(hashes)) - 1,
                               side="right") - 1
        spread = np.maximum(last - first + 1, 0)
        text = np.repeat(first - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
        candidates.append(np.unique(np.stack([text, np.repeat(item, spread)], 1), axis=0))
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < index.words))
    if len(short):
        # A text of very few words is a single shingle, as an item of few words is.
        whole, at = shingles(column.take(pa.array(short)), index.words)
        place, item = _look_up(whole, *index.few)
        for text, i in zip(short[place].tolist(), item.tolist()):
            if index.sizes[i] == 1:
                yield text, int(index.ids[i]), 1, 1
    held, own = -1, None
    for text, item in np.unique(np.concatenate(candidates), axis=0).tolist():
        if text != held:
            held = text
            own = np.unique(runs[before[text]:max(before[text],
                                                  before[text + 1] - index.words + 1)])
        wanted = index.values[index.starts[item]:index.starts[item + 1]]
        place = np.minimum(np.searchsorted(own, wanted), max(len(own) - 1, 0))
        found = int((own[place] == wanted).sum()) if len(own) else 0
        if 100 * found >= percent * len(wanted):
            yield text, int(index.ids[item]), len(wanted), found


def _search(index, percent: int):
    def run(batches):
        for whole in batches:
            ids = whole.column(0)
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                found = list(find_items(whole.column(1).slice(at, _TEXTS_AT_ONCE), index.value,
                                        percent))
                if found:
                    text, item, size, shared = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([at + x for x in text])), pa.array(item, pa.int64()),
                         pa.array(size, pa.int64()), pa.array(shared, pa.int64())],
                        ["doc_id", "item_id", "n_shingles", "n_found"])
    return run


def _item_batches(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts, length = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        length += len(row[1] or "")
        if length > ITEMS_AT_ONCE:
            yield ids, texts
            ids, texts, length = [], [], 0
    if ids:
        yield ids, texts


def leaked_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Which benchmark items stand in which documents.

    `docs` needs ``doc_id, text`` and `items` ``item_id, text``. Returns one row ``doc_id,
    item_id, n_shingles, n_found`` for every item of whose distinct `size`-word shingles a
    document has at least `percent` per cent. A-Z count as a-z. An item of fewer words is one
    shingle, which only an equal text has. Null and blank texts on either side match nothing;
    items with a null id are left out; equal items are each reported.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = (items.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct())
    schema = "doc_id long, item_id long, n_shingles long, n_found long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, part in _item_batches(items):
        index = context.broadcast(index_items(ids, part, size))
        found = found.union(texts.mapInArrow(_search(index, percent), schema))
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
