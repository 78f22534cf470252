"""Exact top vectors by inner product, found through segment statistics from coarse to fine.

A vector is cut into segments, and each segment is summed up by its mean and its deviation.
Two vectors with means m, m' and deviations s, s' in a segment of n components have there an
inner product of at most n * (m * m' + s * s').  The sum over the segments bounds the inner
product from above, and so the distance |a|^2 + |b|^2 - 2ab from below.  Shorter segments give
a closer bound.  A vector whose bound is below the k-th best score known for a query is left out;
what survives the finest segments is scored exactly, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import written

#: Components of a segment, from the coarsest resolution to the finest.
SEGMENTS = (16, 4, 2)
LOWEST = -(2 ** 63)


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out, as are null
    identifiers.  Of the rows with one identifier, the one with the smallest vector counts.
    """
    finite = f"""{id_column} is not null and {vector_column} is not null
        and forall({vector_column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    whole = f"transform({vector_column}, x -> floor({scale}D * double(x)))"
    return vectors.filter(finite).select(F.col(id_column).cast("long").alias("id"), F.expr(whole).alias("vector")).groupBy("id").agg(
        F.min("vector").alias("vector"))


def statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of each row's segments, so scaled that the product of two rows is the bound."""
    cut = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length))).reshape(len(vectors), -1, length)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * length ** 0.5


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best in the block, less those below the query's floor."""
    levels = [(statistics(vectors, n), statistics(queries, n)) for n in SEGMENTS]
    # Bounds are sums of rounded numbers; no error is larger than this share of the lengths' product.
    slack = 1e-9 * np.linalg.norm(queries.astype(float), axis=1) * np.linalg.norm(vectors.astype(float), axis=1).max()
    found = []
    for at, (query, vector, floor) in enumerate(zip(query_ids, queries, floors)):
        left = np.flatnonzero(ids != query)
        for summaries, asked in levels:
            bounds = summaries[left] @ asked[at] + slack[at]
            if len(left) >= k:
                likely = left[np.argpartition(-bounds, k - 1)[:k]]
                floor = max(floor, (vectors[likely] @ vector).min())
            left = left[bounds >= floor]
        scores = vectors[left] @ vector
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(int(query), int(i), int(s)) for i, s in zip(ids[left][best], scores[best]) if s >= floor]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_components: int = 2_000_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products of each query.

    Both tables hold ``id`` and whole-number ``vector``, as from ``quantised``; a row with the query's own
    identifier and vectors of another length are no candidates.  Equal scores go by the smaller identifier.
    The result is exact as long as scores fit 64 bits; with fewer than ``k`` candidates, all are returned.

    Vectors and queries are dealt into blocks of at most about ``block_components`` numbers.  Every group of
    queries first searches one block; the scores found there are its floors in all others.
    """
    spark = vectors.sparkSession
    vectors, queries = (written(t.withColumn("length", F.size("vector")), "vectors") for t in (vectors, queries))
    numbers, asked = (t.agg(F.sum("length")).first()[0] or 0 for t in (vectors, queries))
    blocks = max(spark.sparkContext.defaultParallelism, 1 + numbers // block_components)
    groups = 1 + asked // block_components
    vectors = vectors.withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks})"))
    queries = queries.withColumn("group", F.expr(f"pmod(xxhash64(id, 1), {groups})"))
    home = f"pmod(group, {blocks})"

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        rows = []
        if len(block) and len(group):
            rows = search_block(block["id"].to_numpy(), matrix(block), group["id"].to_numpy(), matrix(group), group["floor"].to_numpy(), k)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def meet(queries: DataFrame, at_home: bool) -> DataFrame:
        """The best of each query in its group's own block, or in each of the others."""
        dealt = vectors.withColumn("group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")))
        sent = queries.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        keys = ["length", "block", "group"]
        dealt, sent = (t.filter(f"(block = {home}) = {at_home}").groupBy(*keys) for t in (dealt, sent))
        return dealt.cogroup(sent).applyInArrow(search, "query_id long, vec_id long, score long")

    first = written(meet(queries.withColumn("floor", F.lit(LOWEST)), True), "first_block")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.expr(f"if(count(*) = {k}, min(score), null)").alias("floor"))
    others = meet(queries.join(floors, "id", "left").fillna(LOWEST, "floor"), False)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(others).withColumn("rank", rank).filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
