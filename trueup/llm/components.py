"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.lineage import materialize


def _all_stars(links: DataFrame) -> bool:
    """Whether each larger node `a` of the distinct `links` has one link, and none has a link to it."""
    ends = F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                            F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    nodes = links.select(ends).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.max((F.col("up") > 0) & (F.col("up") + F.col("down") > 1))).first()[0] is not True


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of `edges` (a, b: long, not null).

    Alternates two steps until all components are stars around their smallest nodes: every node links
    its larger neighbours to its smallest neighbour, then every node links its smaller neighbours and
    itself to the smallest one. Only minima are gathered per node, so hubs with very many neighbours
    don't matter, and the number of rounds grows with the logarithm of the number of nodes. Both
    directions of a link come from one pass over it, so that a round takes few tasks.
    """
    def pairs(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends)))

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.select(pairs(("a", "b"), ("b", "a")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(large.join(least, "a").select(pairs(("a", "m"), ("b", "m"))).where("a <> b").distinct())
        if _all_stars(links):
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
