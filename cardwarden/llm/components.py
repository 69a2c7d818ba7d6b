"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest id among each node and its neighbours.

    An aggregate that the links then join with, so that a node with very many
    links spreads over tasks.
    """
    return links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between ids to (a, b) with b the smallest id that a reaches.

    The smallest id of a component itself has no row.  Alternates two steps
    until every component is a star around its smallest id: larger neighbours
    move to a node's smallest neighbour, then smaller ones do.  The number of
    rounds grows with the logarithm of the longest path.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _smallest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        parents = links.groupBy("a").agg(F.count("*").alias("n"))
        if (parents.where("n > 1").isEmpty()
                and links.join(parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return links
