"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on random lines, and each line keeps its projections sorted.
A query opens a window around its own projection on every line.  Vectors that lie in
enough of the windows are compared with the query in full.  The windows widen until
they are so wide that a vector nearer than the ones found would lie in enough of them
almost surely.  Widening reads only what the wider windows add.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import written

#: Random lines, and the share of their windows that a vector has to lie in to be compared.
LINES = 96
COLLISIONS = 0.62
#: A search ends when the windows reach this many times the distance of the k-th vector found.  A vector at distance d lies in a
#: window of 1.04 d with a chance of 0.70, and so in 62% of 96 windows with a chance of 0.95.
REACH = 1.04
WIDENING = 1.12
SEED = 5


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is not null, not zero, and all finite."""
    return vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter("""
        id is not null and vector is not null and exists(vector, x -> x <> 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the ``k`` nearest vectors found for each query, itself left out."""
    lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], LINES))
    places, windows = vectors @ lines, queries @ lines
    order = np.argsort(places, axis=0, kind="stable")
    arrays = [np.ascontiguousarray(places[order[:, i], i]) for i in range(LINES)]
    order = np.ascontiguousarray(order.T)
    first_width = max(1e-12, float(np.median(places.std(axis=0)))) / 8
    found = []
    for query, vector, centre in zip(query_ids, queries, windows):
        hits, done = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
        left = np.array([np.searchsorted(a, c) for a, c in zip(arrays, centre)])
        right, width, near, distance = left.copy(), first_width, np.zeros(0, np.int64), np.zeros(0)
        while True:
            wider_left = [np.searchsorted(a, c - width, "left") for a, c in zip(arrays, centre)]
            wider_right = [np.searchsorted(a, c + width, "right") for a, c in zip(arrays, centre)]
            added = [part for o, a, b, c, d in zip(order, wider_left, left, right, wider_right) for part in (o[a:b], o[c:d])]
            hits += np.bincount(np.concatenate(added), minlength=len(ids))
            left, right = wider_left, wider_right
            fresh = np.flatnonzero((hits >= COLLISIONS * LINES) & ~done)
            done[fresh] = True
            fresh = fresh[ids[fresh] != query]
            near, distance = np.concatenate([near, fresh]), np.concatenate([distance, np.sqrt(((vectors[fresh] - vector) ** 2).sum(axis=1))])
            if done.all() or len(near) >= k and width >= REACH * np.partition(distance, k - 1)[k - 1]:
                break
            width *= WIDENING
        best = np.lexsort((ids[near], distance))[:k]
        found += [(int(query), int(i), float(d)) for i, d in zip(ids[near][best], distance[best])]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 25_000, query_rows: int = 5_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance, of the ``k`` nearest found.

    Both tables have ``id`` and ``vector``, as from ``usable``.  Vectors are dealt into blocks of
    about ``block_rows`` and queries into groups of about ``query_rows``; every group meets every
    block, so all vectors are searched and a task's memory has a fixed bound.  Equal distances go
    by the smaller identifier.  Only vectors of the query's length are its candidates.
    """
    vectors, queries = written(vectors, "vectors"), written(queries, "vectors")
    blocks, groups = 1 + vectors.count() // block_rows, 1 + queries.count() // query_rows
    dealt = vectors.withColumn("length", F.size("vector")).withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks})")).withColumn(
        "group", F.explode(F.expr(f"sequence(0, {groups - 1})")))
    asked = queries.withColumn("length", F.size("vector")).withColumn("group", F.expr(f"pmod(xxhash64(id), {groups})").cast("int")).withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        rows = search_block(block["id"].to_numpy(), matrix(block), group["id"].to_numpy(), matrix(group), k) if len(block) and len(group) else []
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["length", "block", "group"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
