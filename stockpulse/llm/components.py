"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round hangs every neighbour of a node under the smallest one, first the larger
    neighbours and then the smaller, until each component is a star.  The rounds grow with
    the logarithm of a component's length.  Minima are aggregated before the shuffle, so a
    node with very many neighbours is not gathered in one task, and each round is written
    to shared storage, so that a lost executor costs one round at most.  Nodes that have
    only an edge to themselves, or a null end, are left out.
    """
    links = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("a is not null and b is not null and a <> b").distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.expr("cast(xxhash64(u, v) as decimal(38, 0))"))).first()) != state:
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.expr("least(u, m)").alias("v"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
