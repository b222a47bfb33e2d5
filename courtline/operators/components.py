"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round hangs a node's larger neighbours on its smallest one, then its smaller neighbours, until every
    component is a star around its smallest node.  The number of rounds grows with the logarithm of the
    longest path, and no node's neighbours are ever gathered in one place.  Edges of a node with itself or with
    null say nothing and are dropped, so a node that has no other edges is not in the result.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col("a"), F.col("b")

    def kept(rows: DataFrame) -> DataFrame:
        return rows.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = kept(edges).checkpoint()
    before, after = None, state(now)
    while before != after and after[0]:
        both = now.unionByName(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        now = kept(both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")))
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        hung = now.join(least, "a")
        now = kept(hung.select(b.alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))).checkpoint()
        before, after = after, state(now)
    return now.select(a.alias("node"), b.alias("component")).unionByName(now.select(b.alias("node"), b.alias("component")).distinct())
