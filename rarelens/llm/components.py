"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (long columns ``a``, ``b``):
    ``node`` and ``component``, one of the component's nodes.  Nodes that no
    link names are absent; loops and repeated links change nothing.

    Each round merges every node with a neighbour and keeps the links between
    what remains.  Even rounds merge into the smallest neighbour, which
    folds stars at once; odd rounds go by a hash that changes each time, which
    halves long chains.  Rounds are few (the logarithm of the longest chain)
    and every one is a saved table, so nothing is gathered in one place.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct())
    merges: list[DataFrame] = []
    while not links.isEmpty():
        rank = F.col("to") if len(merges) % 2 == 0 else F.xxhash64("to", F.lit(len(merges)))
        ends = F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("to")),
                       F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                       F.struct(F.col("b").alias("node"), F.col("b").alias("to")),
                       F.struct(F.col("b").alias("node"), F.col("a").alias("to")))
        merge = saved(links.select(F.inline(ends)).groupBy("node")
                      .agg(F.min_by("to", rank).alias("into")))
        merges.append(merge)
        a = merge.select(F.col("node").alias("a"), F.col("into").alias("a2"))
        b = merge.select(F.col("node").alias("b"), F.col("into").alias("b2"))
        links = saved(links.join(a, "a").join(b, "b").where("a2 <> b2")
                      .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                      .distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[-1].select("node", F.col("into").alias("component"))
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("node").alias("into"), "component")
        found = merge.join(later, "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    return saved(found)
