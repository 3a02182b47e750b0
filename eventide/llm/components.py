"""Connected components of a graph that is only ever held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node.

    Alternating stars: each round links every node's larger neighbours to its
    smallest one, then its smaller neighbours likewise.  The number of rounds
    grows with the logarithm of the longest chain, the edge table never grows,
    and only a count and a checksum per round reach the driver.  Nodes without
    an edge (or only with themselves) are not returned.
    """
    links = saved(_links(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))),
                  "components")
    before = _signature(links)
    while before[0]:
        ends = links.union(links.select("lo", "hi")).toDF("u", "v")
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _links(ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")))
        nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(nearest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(nearest))
        links = saved(_links(small), "components")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("hi > lo").distinct()


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free checksum: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))"),
                           F.expr("bit_xor(xxhash64(lo, hi, 1))")).first())
