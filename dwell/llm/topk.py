"""Exact nearest neighbours by inner product, for many queries against all vectors.

Queries and candidates are dealt into tiles. One matrix product scores a tile of
queries against a tile of candidates and keeps each query's best; the short lists are
then merged in a tree, so no task sees more than a few lists of a query at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import written
from dwell.llm.vectors import finite, matrix

FAN_IN = 32


def _padded(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, score)`` of each query's ``k`` best, ties to smaller ids, itself left out.

    Scores are exact while sums of products stay below 2**53.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = _padded(queries, width), _padded(vectors, width).T
    out = []
    for i in range(0, len(queries), 128):
        scores = queries[i:i + 128] @ vectors
        own = query_ids[i:i + 128, None]
        scores[ids[None, :] == own] = -np.inf
        if k < len(ids):
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
            above, equal = scores > least, scores == least
            keep = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        else:
            keep = np.ones_like(scores, bool)
        row, col = np.nonzero(keep & (scores > -np.inf))
        out.append((own[row, 0], ids[col], scores[row, col].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*out)) if out else (query_ids[:0], ids[:0], ids[:0])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, query_tile: int = 8192,
          vector_tile: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query.

    Components are rounded down to multiples of ``1 / scale`` and scores are integers in
    squares of that unit. Vectors that are null, empty or hold null or non-finite
    components take no part; rows without ``vec_id`` neither. Repeated rows count once.
    """
    # written, as counts, queries and candidates start from it
    rows = written(vectors.where(finite() & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
                    is_query.alias("is_query")).dropDuplicates(["vec_id", "v"]), "scaled-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, query_tiles = max(1, -(-total // vector_tile)), max(1, -(-asked // query_tile))
    at = F.xxhash64("vec_id")
    right = rows.select("vec_id", "v", F.pmod(at, F.lit(tiles)).cast("int").alias("tile"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("query_tile"))
    left = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.pmod(at, F.lit(query_tiles)).cast("int").alias("query_tile"),
                                         F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))

    def score(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (("query_id", pa.int64()), ("tile", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64()))})
        query, found, scores = best_in_tile(a["query_id"].to_numpy(), matrix(a["q"]), b["vec_id"].to_numpy(), matrix(b["v"]), k)
        return pa.table({"query_id": query, "tile": pa.array(np.full(len(query), key[0].as_py(), np.int32)), "vec_id": found, "score": scores})

    lists = (left.groupBy("tile", "query_tile").cogroup(right.groupBy("tile", "query_tile"))
             .applyInArrow(score, "query_id long, tile int, vec_id long, score long"))
    while tiles > FAN_IN:
        tiles = -(-tiles // FAN_IN)
        lists = _best(lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN).cast("int")), k).drop("rank")
    return _best(lists.withColumn("tile", F.lit(0)), k).select("query_id", "rank", "vec_id", "score")


def _best(lists: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
