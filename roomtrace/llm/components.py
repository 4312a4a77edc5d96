"""Connected components of links, by stars that grow and shrink in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import saved


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest neighbour of a, a included, as ``low``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").withColumn("low", F.least("a", "low"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has links to one smaller node only, which has none itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("low")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("low")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg((F.min("low") < F.max("low")).alias("open")).where("open").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    ``links`` has integer columns ``a`` and ``b``.  Every step links nodes to
    smaller ones, first those above a node and then those below, until each
    component is a star around its smallest node.  Steps only keep slim rows
    and write them out, so no node's neighbours are gathered.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        small = _towards_smallest(large)
        links = saved(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
