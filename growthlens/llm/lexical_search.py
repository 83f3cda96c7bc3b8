"""Rank documents for short texts by the words they share, with terms owned by successive stages.

Documents are read once. What they hold of the wanted terms is stored as postings, in blocks of
documents. The terms are then dealt to a few owners, rarest first. A bundle of items visits one
owner after the other, and carries a sparse accumulator of document scores for every item and
block: each owner is a cogroup of the bundles with its postings, adding its terms' integer
contributions. A document leaves an accumulator only when all terms still to come, at their
highest, couldn't lift it among the block's best, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from growthlens.llm.batches import text_slices
from growthlens.llm.storage import RunFolder
from growthlens.llm.words import find_words, hash_words, text_bytes

#: Owners that the terms are dealt to.
OWNERS = 4
#: Terms, with repeats between items, that one bundle of items holds at most.
TERMS_AT_ONCE = 500_000
#: What scores are counted in, the percentage by which a document's length counts, and how fast
#: repeats of a term lose their effect.
SCALE, OWN_LENGTH, SATURATION = 1_000_000_000, 25, 12
#: No term's share of a score reaches its weight times this.
_HIGHEST = SCALE // 1000
#: Stands for all terms of a document.
_ALL = -1

# Letters and digits, and all characters beyond ASCII, make up terms; A-Z are read as a-z.
_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"az"):
    _PLAIN[_first:_last + 1] = np.arange(_first, _last + 1)
_PLAIN[65:91] = np.arange(97, 123)

_POSTINGS = ("block long, term int, place array<int>, times array<int>, n_docs long, "
             "n_terms long, doc_id array<long>")
_SCORES = "block long, item int, place array<int>, score array<long>"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of all texts, and how many terms lie before each text."""
    data, starts = text_bytes(column)
    data = _PLAIN[data]
    begin, end, before = find_words(data, starts)
    return hash_words(data, begin, end), before


def _item_terms(batches):
    for batch in text_slices(batches):
        hashes, before = _terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.ListArray.from_arrays(
                pa.array(before, pa.int32()), pa.array(hashes.view(np.int64)))],
            ["item_id", "terms"])


def _bundles(items: DataFrame) -> Iterator[SimpleNamespace]:
    """The items' terms, as many items at a time as a bundle may hold."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_terms, "item_id long, terms array<long>").toLocalIterator()
    ids, terms, size = [], [], 0
    for row in rows:
        if ids and size + len(row.terms) > TERMS_AT_ONCE:
            yield _bundle(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(row.item_id)
        terms.append(np.array(row.terms, np.int64).view(np.uint64))
        size += len(row.terms)
    if size:
        yield _bundle(ids, terms)


def _bundle(ids: list[int], terms: list[np.ndarray]) -> SimpleNamespace:
    vocabulary = np.unique(np.concatenate(terms))
    return SimpleNamespace(ids=ids, vocabulary=vocabulary, items=[
        np.unique(np.searchsorted(vocabulary, own), return_counts=True) for own in terms])


def _find_postings(vocabulary):
    def run(batches):
        wanted = vocabulary.value
        block = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            # Places follow the ids, so that a lower place wins a tie.
            batch = batch.sort_by("doc_id")
            hashes, before = _terms(batch.column("text"))
            lengths = np.diff(before)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            found = np.flatnonzero(wanted[at] == hashes)
            doc = np.repeat(np.arange(len(lengths)), lengths)[found]
            pairs, times = np.unique(at[found] * len(lengths) + doc, return_counts=True)
            term, place = np.divmod(pairs, len(lengths))
            filled = np.flatnonzero(lengths)
            cuts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else []
            starts = np.r_[0, len(filled) + np.r_[cuts, len(term)]].astype(np.int32)
            times = np.r_[lengths[filled], times]
            n_rows = len(starts) - 1
            lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(values.astype(np.int32)))
                     for values in (np.r_[filled, place], times)]
            ids = pa.array([batch.column("doc_id").to_pylist()] + [None] * (n_rows - 1),
                           pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n_rows, block)),
                 pa.array(np.r_[_ALL, term[cuts]].astype(np.int32)), *lists,
                 pa.array(np.diff(starts).astype(np.int64)),
                 pa.array(np.diff(np.r_[0, np.cumsum(times)][starts]).astype(np.int64)), ids],
                ["block", "term", "place", "times", "n_docs", "n_terms", "doc_id"])
            block += 1
    return run


def _weigh(postings: DataFrame, n_terms: int) -> SimpleNamespace:
    """Each term's weight and owner, and the number and mean length of documents as counts."""
    counts = postings.groupBy("term").agg(F.sum("n_docs").alias("docs"),
                                          F.sum("n_terms").alias("terms")).toArrow().to_pydict()
    held = dict(zip(counts["term"], counts["docs"]))
    n_docs = held.pop(_ALL, 0)
    total = dict(zip(counts["term"], counts["terms"])).get(_ALL, 0)
    weight = np.zeros(n_terms, np.int64)
    for term, docs in held.items():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    # Rare terms go first, and every owner gets about as many postings.
    order = sorted((term for term in held if weight[term] > 0), key=lambda term: (held[term], term))
    share = np.cumsum([held[term] for term in order], dtype=np.float64)
    owner = np.full(n_terms, -1)
    owner[order] = np.minimum(share / (share[-1] if len(share) else 1) * OWNERS, OWNERS - 1)
    return SimpleNamespace(weight=weight, owner=owner, n_docs=n_docs, n_terms=total)


def _visit(items, facts, stage: int, best: int):
    """One owner's part of the scores: its own terms' shares are added to the accumulators."""
    def run(key: tuple, bundles: pa.Table, postings: pa.Table) -> pa.Table:
        known = facts.value
        places, times = (column.combine_chunks() for column in
                         (postings.column("place"), postings.column("times")))
        starts = places.offsets.to_numpy()
        places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        rows = {term: slice(lo, hi) for term, lo, hi in zip(
            postings.column("term").to_pylist(), starts[:-1].tolist(), starts[1:].tolist())}
        lengths = np.zeros(int(places[rows[_ALL]].max(initial=-1)) + 1, np.int64)
        lengths[places[rows[_ALL]]] = times[rows[_ALL]]
        slack = SATURATION * (100 - OWN_LENGTH + OWN_LENGTH * lengths * known.n_docs
                              // max(known.n_terms, 1))
        shares = {term: known.weight[term] * (SCALE * times[row]
                                              // (1000 * times[row] + slack[places[row]]))
                  for term, row in rows.items() if term != _ALL}
        carried = dict(zip(bundles.column("item").to_pylist(),
                           zip(bundles.column("place"), bundles.column("score"))))
        found = []
        for item, (terms, repeats) in enumerate(items.value):
            scores = np.zeros(len(lengths), np.int64)
            open_to = slice(None)
            if item in carried:
                open_to, before = (values.values.to_numpy() for values in carried[item])
                scores[open_to] = before
            later = known.owner[terms]
            bound = _HIGHEST * int((known.weight[terms] * repeats)[later >= stage].sum())
            closed = item in carried and len(before) >= best and bound < np.partition(
                before, -best)[-best]
            for term, repeat in zip(terms[later == stage].tolist(), repeats[later == stage].tolist()):
                if term in shares:
                    scores[places[rows[term]]] += repeat * shares[term]
            if closed:
                # The others can't be among the best any more, whatever terms they hold.
                inside = np.zeros(len(scores), bool)
                inside[open_to] = True
                scores[~inside] = 0
            kept = np.flatnonzero(scores)
            if len(kept) > best:
                bound = _HIGHEST * int((known.weight[terms] * repeats)[later > stage].sum())
                least = np.partition(scores[kept], -best)[-best]
                kept = kept[scores[kept] + bound >= least]
            if len(kept):
                found.append((item, kept.astype(np.int32), scores[kept]))
        return pa.table([pa.array([key[0].as_py()] * len(found), pa.int64()),
                         pa.array([item for item, _, _ in found], pa.int32()),
                         pa.array([place for _, place, _ in found], pa.list_(pa.int32())),
                         pa.array([score for _, _, score in found], pa.list_(pa.int64()))],
                        ["block", "item", "place", "score"])
    return run


def _rank_bundle(docs: DataFrame, bundle: SimpleNamespace, best: int, folder: RunFolder,
                 name: str) -> DataFrame:
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    vocabulary, items = share(bundle.vocabulary), share(bundle.items)
    postings = folder.keep(docs.mapInArrow(_find_postings(vocabulary), _POSTINGS),
                           f"postings-{name}")
    known = _weigh(postings, len(bundle.vocabulary))
    facts = share(known)
    owners = spark.createDataFrame(
        pa.table({"term": pa.array(np.arange(len(known.owner)), pa.int32()),
                  "owner": pa.array(known.owner, pa.int32())}))
    bundles = spark.createDataFrame([], _SCORES)
    for stage in range(OWNERS):
        # Every owner also sees the lengths of all documents.
        owned = owners.where(F.col("owner") == stage).select("term").union(
            spark.range(1).select(F.lit(_ALL).alias("term")))
        part = postings.select("block", "term", "place", "times").join(F.broadcast(owned), "term")
        bundles = bundles.groupBy("block").cogroup(part.groupBy("block")).applyInArrow(
            _visit(items, facts, stage, best), _SCORES)
    ids = postings.where(F.col("term") == _ALL).select("block", "doc_id")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = (bundles.join(ids, "block")
             .select("item", "doc_id", F.explode(F.arrays_zip("place", "score")).alias("hit"))
             .select("item", F.expr("doc_id[hit.place]").alias("doc_id"), "hit.score")
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best))
    names = spark.createDataFrame(
        pa.table({"item": pa.array(np.arange(len(bundle.ids)), pa.int32()),
                  "item_id": pa.array(bundle.ids, pa.int64())}))
    result = folder.keep(found.join(F.broadcast(names), "item").select(
        "item_id", "rank", "doc_id", "score"), f"ranked-{name}")
    for shared in (vocabulary, items, facts):
        shared.destroy()
    return result


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the `best` documents for every item's text.

    A term is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z read
    as a-z. The score sums over an item's terms, repeats included, how rare the term is times how
    much of it the document has, against the document's length. Ranks begin at 1; of equal scores
    the lower ``doc_id`` is first. Documents that share no term with an item aren't ranked for it.

    Texts that are null or have no term find nothing and count for nothing. Documents without an
    id take no part. Repeated rows are documents, or items, of their own. The items are taken in
    bundles of `TERMS_AT_ONCE` terms, each with its own pass over the documents.
    """
    spark = docs.sparkSession
    folder = RunFolder(spark, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null")
    ranked = [_rank_bundle(docs, bundle, best, folder, str(number))
              for number, bundle in enumerate(_bundles(items))]
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in ranked:
        result = result.union(part)
    return result


def benchmark_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
