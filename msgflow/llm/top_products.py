"""Exact search for the largest inner products, by aggregating sorted lists without random access.

The vectors are cut into blocks.  In a block, each component has a list of its values in order,
and every entry brings along its vector's length.  A query reads all lists from their best end in
step.  What a vector has shown so far bounds its score from both sides: the part not yet read can't
beat the values where the lists stand, nor the product of the lengths that are left.  Reading stops
once few vectors can still reach the query's best ones; their scores are then added up exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Numbers in a block of vectors or queries; one task holds a block of each.
BLOCK_VALUES = 1 << 20
#: Shares of the lists after which bounds are compared.
STOPS = (0.25, 0.5, 0.625, 0.75, 0.875, 1.0)
#: Reading stops when no more than this many times the wanted number of vectors are left.
FEW = 4

_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class Lists(NamedTuple):
    """A block's vectors, and for each component the vectors by its value, with these values in order."""

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    values: np.ndarray
    squares: np.ndarray


def sort_lists(ids: np.ndarray, vectors: np.ndarray) -> Lists:
    """The lists of a block of whole-number vectors."""
    order = np.argsort(vectors, 0, kind="stable").T.copy()
    values = np.take_along_axis(vectors.T, order, 1).astype(float)
    return Lists(ids, vectors, order, values, (vectors.astype(float) ** 2).sum(1))


def best_in_lists(lists: Lists, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors but the query's ``own``: by falling score, then id."""
    n, d = lists.vectors.shape
    weight, down = query.astype(float), query >= 0
    known, rest = np.zeros(n), lists.squares.copy()
    unread = np.full((-(-d // 8), n), 255, np.uint8)
    open_ = lists.ids != own
    left = np.flatnonzero(open_)
    # Bounds are sums of floating-point numbers; scores are not.
    slack = 1 + 1e-9 * np.sqrt((weight ** 2).sum() * lists.squares.max(initial=0))
    at = 0
    for to in sorted({round(n * stop) for stop in STOPS} - {0}):
        if len(left) <= FEW * k:
            break
        for i in range(d):
            part = slice(n - to, n - at) if down[i] else slice(at, to)
            seen, value = lists.order[i, part], lists.values[i, part]
            some = open_[seen]
            seen, value = seen[some], value[some]
            known[seen] += weight[i] * value
            rest[seen] -= value * value
            unread[i >> 3][seen] &= np.uint8(255 - (1 << (i & 7)))
        at = to
        # Per set of eight unread lists: the most they can add, and the query's share of squares in them.
        tops = np.zeros((2, 8 * len(unread)))
        tops[:, :d] = weight * np.where(down, lists.values[:, n - to], lists.values[:, to - 1]), weight ** 2
        most, share = np.zeros(len(left)), np.zeros(len(left))
        for eight, unseen in enumerate(unread):
            sums = _BITS @ tops[:, 8 * eight:8 * eight + 8].T
            most += sums[unseen[left], 0]
            share += sums[unseen[left], 1]
        reach = np.sqrt(share * np.maximum(rest[left], 0)) + slack
        lower, upper = known[left] - reach, known[left] + np.minimum(most + slack, reach)
        left = left[upper >= np.partition(lower, len(lower) - k)[len(lower) - k]]
        open_[:] = False
        open_[left] = True
    scores = lists.vectors[left] @ query
    best = np.lexsort((lists.ids[left], -scores))[:k]
    return lists.ids[left][best], scores[best]


def _whole(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = np.asarray(vectors.combine_chunks().flatten(), np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), -1)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: float = 1024) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have a ``vec_id`` and an ``embedding``, whose components count as
    ``floor(scale * x)``; the score is the inner product of these whole numbers and must fit a
    long.  Ties go to the smaller id, and vectors with the query's own id are left out.  A vector
    that is null or has a null or non-finite component takes no part, nor does a row without an id
    or a vector of another length than the query's.  Of a query's repeated rows one counts; a
    vector's repeated rows all do.  An empty table gives no row.
    """
    real = F.expr("vec_id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    vectors, queries = (t.where(real).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def blocks(table: DataFrame) -> int:
        return -(-(table.agg(F.sum(F.size("embedding"))).first()[0] or 1) // BLOCK_VALUES)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.select("*", F.size("embedding").alias("d"), F.lit(own == "asked").alias("asks"),
                            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_own)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    n_vectors, n_queries = blocks(vectors), blocks(queries)
    cells = dealt(vectors, "held", n_vectors, "asked", n_queries).unionByName(dealt(queries, "asked", n_queries, "held", n_vectors))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"]
        asked, held = table.filter(asks), table.filter(pa.compute.invert(asks))
        found = []
        if len(asked) and len(held):
            lists = sort_lists(held["vec_id"].to_numpy(), _whole(held["embedding"], scale))
            for own, query in zip(asked["vec_id"].to_pylist(), _whole(asked["embedding"], scale), strict=True):
                ids, scores = best_in_lists(lists, own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = cells.groupBy("d", "held", "asked").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100, among all vectors."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
