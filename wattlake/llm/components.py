"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import stored


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One half-step: every node hands its smallest neighbour to those of its
    neighbours that are larger than it, or to the others and itself."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = stored(both.distinct(), "components")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .unionByName(least.select("a", F.col("least").alias("b"))))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that
    occurs in ``links`` (a, b: long, not null). Nodes without links are absent.

    Links are replaced by links to ever smaller nodes until each node points to
    its root; the number of rounds grows with the logarithm of the longest
    chain, and no round has more rows than there are links and nodes.
    """
    links, before = stored(links.where("a <> b").distinct(), "components"), None
    while True:
        # links are distinct, and neither figure depends on the order of the rows
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
