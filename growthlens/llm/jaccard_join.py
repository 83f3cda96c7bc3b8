"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts of similarity t or more must share a shingle within a short prefix of either
text, whatever order all shingles are put in. Rare shingles come first in both orders used
here, by counts over the whole corpus, so unrelated texts and common passages rarely make
a candidate. A pair that shares a prefix shingle under one order only is dropped before any
text is compared; the rest is compared exactly.

Texts with equal shingle sets are one class and compared once, as copies would be the bulk
of all pairs. A shingle that many classes have in their prefix makes a crowd: its members
are dealt in blocks, each pair of blocks is one small comparison, and only links that join
something new are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.storage import RunFolder
from growthlens.llm.words import mix, shingles

BUCKETS = 1 << 20
_SLICES = 16
#: Classes sharing one prefix shingle up to which pairs are listed one by one.
CROWD = 24
#: Members of a crowd in one block; a comparison holds two blocks.
BLOCK = 512
#: Rows of ids that may be sent to every executor (16 bytes each); beyond it they are shuffled.
BROADCAST_ROWS = 4_000_000
_TEXTS_AT_ONCE = 2000


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
        yield batch.slice(at, _TEXTS_AT_ONCE)


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(BUCKETS - 1)).astype(np.int64)


def _class_keys(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys of each set of shingles, equal for equal sets."""
    sums = []
    for seed in (11, 12):
        total = np.r_[np.uint64(0), np.cumsum(mix(values + np.uint64(seed)), dtype=np.uint64)]
        sums.append(mix(total[starts[1:]] - total[starts[:-1]]).view(np.int64))
    return sums[0], sums[1]


def _describe(size: int):
    def run(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        empty = pa.array([], pa.int64())
        for whole in batches:
            for batch in _parts(whole):
                values, starts = shingles(batch.column(1), size)
                np.add(counts, np.bincount(_bucket(values), minlength=BUCKETS), out=counts)
                k1, k2 = _class_keys(values, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(starts)), pa.array(k1), pa.array(k2),
                     pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())],
                    ["id", "n", "k1", "k2", "slice", "counts"])
        if counts.any():
            pieces = [x.tobytes() for x in np.split(counts, _SLICES)]
            none = pa.nulls(_SLICES, empty.type)
            yield pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.array(range(_SLICES), pa.int32()),
                 pa.array(pieces, pa.binary())], ["id", "n", "k1", "k2", "slice", "counts"])
    return run


def _sum_slices(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    total = np.zeros(BUCKETS // _SLICES, dtype=np.int64)
    for piece in table.column("counts"):
        total += np.frombuffer(piece.as_buffer(), dtype=np.int64)
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()),
                     "counts": pa.array([total.tobytes()], pa.binary())})


def _shingle_counts(described: DataFrame) -> np.ndarray:
    """How many sets have a shingle in each hash bucket: a table of fixed size."""
    rows = (described.where("slice is not null").select("slice", "counts").groupBy("slice")
            .applyInArrow(_sum_slices, "slice int, counts binary").collect())
    counts = np.zeros(BUCKETS, dtype=np.int64)
    width = BUCKETS // _SLICES
    for row in rows:
        counts[row["slice"] * width:(row["slice"] + 1) * width] = np.frombuffer(row["counts"],
                                                                                np.int64)
    return counts


def _prefixes(size: int, percent: int, counts):
    """Rows of (prefix shingle under one order, class) for both orders."""
    def run(batches):
        # Counts are ranked so that they fit above the tie-breaking hash.
        rank = np.minimum(counts.value, (1 << 23) - 1).astype(np.uint64)
        low = np.uint64((1 << 40) - 1)
        for whole in batches:
            for batch in _parts(whole):
                values, starts = shingles(batch.column(1), size)
                cls, _ = _class_keys(values, starts)
                common = rank[_bucket(values)]
                for order in (0, 1):
                    tie = mix(values + np.uint64(order + 21))
                    place = ((common >> np.uint64(2 * order)) << np.uint64(40)) | (tie & low)
                    picks, owners = [], []
                    for i, (lo, hi) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                        n = hi - lo
                        if n == 0:
                            continue
                        take = n - -(-percent * n // 100) + 1
                        picks.append(lo + np.argpartition(place[lo:hi], take - 1)[:take])
                        owners.append((i, take))
                    if picks:
                        own = np.repeat(*np.array(owners).T)
                        token = (tie[np.concatenate(picks)] & ~np.uint64(1)) | np.uint64(order)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(token.view(np.int64)), pa.array(cls[own])],
                            ["token", "cls"])
    return run


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among sets of distinct values that suffice to connect all that are similar.

    Sets x and y are similar if 100 * |x and y| >= percent * |x or y|.
    """
    sizes = np.array([len(x) for x in sets])
    values, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[place] > 1
    column = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], column[place[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        common += (has @ has.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    found, left = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        queue = [root]
        while queue:
            x = queue.pop()
            for y in np.flatnonzero(linked[x] & left).tolist():
                left[y] = False
                found.append((x, y))
                queue.append(y)
    return found


def _compare(size: int, percent: int):
    """Links within each run of rows of one cell; columns cell, id, text, sorted by cell."""
    def finish(ids, sets):
        if len(ids) > 1:
            for x, y in link_sets(sets, percent):
                yield ids[x], ids[y]

    def run(batches):
        cell, ids, sets = None, [], []
        for whole in batches:
            for batch in _parts(whole):
                values, starts = shingles(batch.column(2), size)
                found = []
                cells = batch.column(0).to_pylist()
                for i, doc in enumerate(batch.column(1).to_pylist()):
                    if cells[i] != cell:
                        found += finish(ids, sets)
                        cell, ids, sets = cells[i], [], []
                    if doc not in ids:
                        ids.append(doc)
                        sets.append(values[starts[i]:starts[i + 1]].copy())
                if found:
                    a, b = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()),
                                                      pa.array(b, pa.int64())], ["a", "b"])
        found = list(finish(ids, sets))
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             ["a", "b"])
    return run


def _groups(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Classes to compare with each other: rows of (group, cls), each candidate in a group.

    `sizes` has ``cls, n``, the number of shingles. Sets whose sizes differ too much can't be
    similar.
    """
    few = (shared.where(F.col("size") <= CROWD).groupBy("token")
           .agg(F.sort_array(F.collect_list("cls")).alias("all")))
    pairs = (few.select(F.col("token").bitwiseAND(F.lit(1)).alias("order"),
                        F.posexplode("all").alias("at", "a"), "all")
             .select("order", "a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("b"))
             .groupBy("a", "b").agg(F.count_distinct("order").alias("orders"))
             .where("orders = 2").select("a", "b")
             .join(sizes.select(F.col("cls").alias("a"), F.col("n").alias("na")), "a")
             .join(sizes.select(F.col("cls").alias("b"), F.col("n").alias("nb")), "b")
             .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
             .select("a", "b").distinct())
    # Classes with the same first partner are compared as one group, other pairs alone.
    first = pairs.groupBy("b").agg(F.min("a").alias("first"))
    alone = (pairs.join(first, "b")
             .join(first.select(F.col("b").alias("a"), F.col("first").alias("other")), "a", "left")
             .where("first <> a and (other is null or other <> first)")
             .select(F.xxhash64(F.lit(1), "a", "b").alias("group"), "a", "b"))
    star = F.xxhash64(F.lit(2), "first").alias("group")

    crowded = shared.where(F.col("size") > CROWD)
    # The class with most crowded shingles is at the centre of its crowd.
    weight = crowded.groupBy("cls").agg(F.count("*").alias("weight"))
    centre = F.max(F.struct("weight", "cls")).alias("centre")
    hubs = (crowded.join(weight, "cls").groupBy("token").agg(centre)
            .select("token", F.xxhash64(F.lit(3), "centre.cls").alias("group")))
    return (alone.select("group", F.explode(F.array("a", "b")).alias("cls"))
            .union(first.select(star, F.col("b").alias("cls")))
            .union(first.select(star, F.col("first").alias("cls")))
            .union(crowded.join(hubs, "token").select("group", "cls")).distinct())


def _cells(groups: DataFrame) -> DataFrame:
    """Cut large groups: rows of (cell, cls), one cell for each two blocks of a group."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return (groups.join(sizes, "group").withColumn("mine", F.expr("pmod(xxhash64(cls), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select(F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other"))
                    .alias("cell"), "cls"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of `size`-word shingles are similar.

    Returns ``doc_id, n_shingles, class_id, component_id``: the smallest id of the documents
    with the same set, and the smallest id reachable over links of at least `percent` per
    cent Jaccard similarity. Words are runs of bytes other than ASCII white space; A-Z count
    as a-z. A text shorter than `size` words is one shingle; a null or blank text has none
    and is linked with nothing. Ids must be unique and not null; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    folder = RunFolder(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    described = folder.keep(texts.mapInArrow(
        _describe(size), "id long, n long, k1 long, k2 long, slice int, counts binary"), "sets")
    counts = spark.sparkContext.broadcast(_shingle_counts(described))
    described = described.where("id is not null").select("id", "n", "k1", "k2")
    classes = folder.keep(described.where("n > 0").groupBy("k1", "k2")
                          .agg(F.min("id").alias("class_id"), F.min("n").alias("size")), "classes")

    rows = texts.mapInArrow(_prefixes(size, percent, counts), "token long, cls long")
    tokens = (rows.repartition("token").distinct().groupBy("token")
              .agg(F.collect_list("cls").alias("all")))
    shared = folder.keep(tokens.where("size(all) > 1")
                         .select("token", F.size("all").alias("size"),
                                 F.explode("all").alias("cls")), "shared")
    sizes = classes.select(F.col("k1").alias("cls"), F.col("size").alias("n"))
    cells = folder.keep(_cells(_groups(shared, sizes, percent)).join(
        classes.select(F.col("k1").alias("cls"), F.col("class_id").alias("id")), "cls")
        .select("cell", "id"), "cells")
    wanted = F.broadcast(cells) if cells.count() <= BROADCAST_ROWS else cells
    links = (texts.join(wanted, "id").select("cell", "id", "text").repartition("cell")
             .sortWithinPartitions("cell").mapInArrow(_compare(size, percent), "a long, b long"))
    groups = connected_components(links, folder)
    return (described.join(classes.drop("size"), ["k1", "k2"], "left")
            .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("component", "class_id", "id").alias("component_id")))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by 85 per cent similarity of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
