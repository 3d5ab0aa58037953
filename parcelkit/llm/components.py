"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.sources.storage import delete_table, new_table_path, write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: ``(node, component)``.

    ``edges`` has the node columns ``a`` and ``b``; direction, repeats and
    self-loops don't matter. Each step links a node's neighbours to its
    smallest neighbour, first the larger ones, then the smaller ones, until
    every component is a star around its smallest node. The edges of a step
    are a stored table; the table before it is deleted.
    """
    spark = edges.sparkSession
    smallest = F.least("a", "b")
    current = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), smallest.alias("b")).distinct()
    path, state = None, None
    while True:
        now = new_table_path(spark, "links")
        current = write_and_read(current, now)
        if path:
            delete_table(spark, path)
        path, before = now, state
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        current = smaller.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m")).distinct()
