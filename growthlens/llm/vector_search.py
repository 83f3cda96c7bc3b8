"""Exact top-k search by inner product: tiled matrix products and merged top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from growthlens.llm.storage import RunFolder

#: Queries sent to the executors at once; more take further passes over the vectors.
QUERIES_AT_ONCE = 8192
#: Vectors in one matrix product.
TILE = 2048
#: Top lists of one query merged at once before the last merge.
_BRANCHES = 64


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int):
    """Per vector length: ids and matrix of floor(scale * x), without incomplete vectors."""
    sizes = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False), nan=-1)
    sizes = sizes.astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
    ids = ids.to_numpy()
    for size in np.unique(sizes[sizes >= 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        whole = np.isfinite(matrix).all(axis=1)
        if whole.any():
            yield size, ids[rows[whole]], np.floor(scale * matrix[whole])


def top_of_tile(queries: np.ndarray, query_ids: np.ndarray, tile: np.ndarray,
                tile_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of a tile for each query: query number, id and score; ties to smaller ids."""
    order = np.argsort(tile_ids)
    tile, tile_ids = tile[order], tile_ids[order]
    bound = np.abs(queries).max(initial=0) * np.abs(tile).max(initial=0) * max(1, tile.shape[1])
    if bound < 2 ** 50:
        scores = (queries @ tile.T).astype(np.int64)
    else:
        scores = queries.astype(np.int64) @ tile.astype(np.int64).T
    own = query_ids[:, None] == tile_ids[None, :]
    take = min(k + 1, len(tile_ids))
    if bound < 2 ** 50:
        # One number per score and place makes the order total.
        place = scores * len(tile_ids) + np.arange(len(tile_ids))[::-1]
        place[own] = np.iinfo(np.int64).min
        best = np.argpartition(place, len(tile_ids) - take, axis=1)[:, -take:]
    else:
        best = np.argsort(-scores, axis=1, kind="stable")[:, :take]
    query = np.repeat(np.arange(len(queries)), take)
    best = best.reshape(-1)
    other = ~own[query, best]
    query, best = query[other], best[other]
    return _first_k(query, tile_ids[best], scores[query, best], k)


def _first_k(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    begin = np.searchsorted(query, query)
    keep = np.arange(len(query)) - begin < k
    return query[keep], ids[keep], scores[keep]


def _search(queries, k: int, scale: int):
    def run(batches):
        held: dict[int, tuple] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                part = batch.slice(at, TILE)
                for size, ids, tile in whole_vectors(part.column(0), part.column(1), scale):
                    if size not in queries.value:
                        continue
                    own_ids, own = queries.value[size]
                    found = top_of_tile(own, own_ids, tile, ids, k)
                    if size in held:
                        found = _first_k(*(np.concatenate(x) for x in zip(held[size], found)), k)
                    held[size] = found
        for size, (query, ids, scores) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.value[size][0][query]), pa.array(ids), pa.array(scores)],
                ["query_id", "vec_id", "score"])
    return run


def _query_blocks(queries: DataFrame, scale: int):
    """Queries in blocks of bounded size, by vector length."""
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERIES_AT_ONCE:
            yield _pack(rows, scale)
            rows = []
    if rows:
        yield _pack(rows, scale)


def _pack(rows: list, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return {size: (own, matrix) for size, own, matrix in whole_vectors(ids, vectors, scale)}


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10,
                    scale: int = 1024) -> DataFrame:
    """The `k` highest inner products of each query with all other vectors.

    Both tables need ``vec_id, embedding``. Components x count as floor(scale * x), so scores
    are whole and exact. Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    vec_id. Vectors that are null or hold a null or non-finite component take no part; vectors
    of different length don't meet; a query with fewer than `k` others has them all.
    """
    spark = vectors.sparkSession
    folder = RunFolder(spark, "vector-search")
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    schema = "query_id long, vec_id long, score long"
    path = f"{folder.path}/lists"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _query_blocks(queries.select(*columns), scale):
        shared = spark.sparkContext.broadcast(block)
        (vectors.select(*columns).mapInArrow(_search(shared, k, scale), schema)
         .write.mode("append").parquet(path))
    lists = spark.read.schema(schema).parquet(path).withColumn(
        "branch", F.pmod(F.xxhash64("vec_id"), F.lit(_BRANCHES)))
    best = [F.desc("score"), F.asc("vec_id")]
    place = F.row_number().over(Window.partitionBy("query_id", "branch").orderBy(*best))
    lists = lists.withColumn("place", place).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return (lists.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_ten_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
