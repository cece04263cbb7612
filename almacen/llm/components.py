"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.common import stored


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest of them and itself.

    With `larger` only neighbours above the node move, else those below it and
    the node itself.  Neither step changes what is connected, and alternating
    them leaves each node tied to the smallest of its component.
    """
    rows = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = rows.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = rows.join(least, "a")
    moved = moved.filter("b > a").select(F.col("m").alias("a"), "b") if larger else moved.select(F.col("m").alias("a"), "b").unionByName(least.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return moved.filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node on a link; a component is named by its smallest node.

    `links` has columns a < b.  The number of rounds grows with the logarithm of
    the longest path.
    """
    state = None
    links = stored(links.select("a", "b").distinct(), "links")
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, True), False), "links")
        row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if (row["n"], row["x"]) == state:
            break
        state = (row["n"], row["x"])
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
