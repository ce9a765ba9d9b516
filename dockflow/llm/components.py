"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.stored import written


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them and itself: all
    neighbours larger than the node, or the smaller ones and the node."""
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    both = links.join(low, "a")
    if larger_only:
        out = both.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = both.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)`` that is not the
    smallest of its component; ``component`` is the smallest node it reaches.

    Alternates between hanging larger neighbours and smaller neighbours on the
    smallest one until nothing changes, which takes a number of rounds about
    logarithmic in the longest path. The table never grows beyond the links
    and stays distributed; each round is written to the shared folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        links = written(_towards_smallest(_towards_smallest(links, True), False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
