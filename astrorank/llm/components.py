"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrorank.operators.materialize import materialize


def _lowest(edges: DataFrame, towards: str) -> DataFrame:
    """One half round of star contraction over edges ``(a, b)`` with ``a > b``.

    ``large``: every node hands its larger neighbours to the smallest node it
    knows.  ``small``: every node hands its smaller neighbours, and itself, to
    the smallest of them.
    """
    if towards == "large":
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        moved = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(low, "a").select("b", "m").union(low.select("a", "m")).toDF("a", "b")
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; ``component`` is the smallest node reachable.

    ``links`` has two columns of ids; direction, repeats and links of a node to
    itself don't matter.  Rounds of star contraction run until nothing changes,
    which takes a number of rounds in the order of the logarithm of the largest
    component.  Each round is stored, so a lost executor costs one round at most.
    """
    a, b = links.columns[:2]
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_lowest(_lowest(edges, "large"), "small"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
