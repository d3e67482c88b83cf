"""Connected components of a graph given as pairs, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwell.llm.tables import written


def _hook(edges: DataFrame) -> DataFrame:
    """Point every node and its neighbours at the smallest node among them.

    ``edges`` holds (a, b) with a > b.  Minima come from partial aggregates and
    a join, so a node with many neighbours never forms one group in a task.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.where("a > b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return small.union(low.select("a", F.col("low").alias("b"))).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node in ``pairs`` (columns a, b of one integer type).

    ``component`` is the smallest node reachable, the node itself included.
    Self pairs, repeated pairs and either order are allowed; pairs with a null are
    ignored.  An empty input gives an empty table.
    """
    edges = written(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark, edges = now, written(_hook(edges), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
