"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import stored


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Hang neighbours on the smallest node of each neighbourhood.

    ``upward``: every node links its larger neighbours to the smallest node around
    it. Otherwise it links itself and its smaller neighbours to the smallest one.
    """
    if upward:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, component``.

    ``links`` has two columns of one orderable type. Their order, repeats and
    links of a node to itself do not matter; links with a null are ignored. The number
    of rounds grows with the logarithm of the longest chain, and every round's
    links are written to the shared folder, so no round is ever computed twice.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` is not null and `{b}` is not null")
    links = stored(links.where("a > b").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        for upward in (True, False):
            links = _to_smallest(links, upward).where("a > b").distinct()
        links = stored(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
