"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links(a, b)``: ``(node, component)``, both long.

    A component is named by its smallest node. Nodes that only link to
    themselves, and nulls, are left out. Each step hangs every node below the
    smallest neighbour it can see (first the larger neighbours, then the rest),
    so the number of links never grows and chains halve. Minima are combined
    before each shuffle, and the joins back to them are ones that adaptive
    execution can split when one node has very many links.
    """
    low, high = F.least("a", "b").cast("long"), F.greatest("a", "b").cast("long")
    stars = stored(links.where("a <> b").select(high.alias("node"), low.alias("root")).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        larger = stored(larger, "larger")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root <> least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        found = stored(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        if _digest(found) == _digest(stars):
            break
        stars = found
    roots = found.select(F.col("root").alias("node")).distinct()
    return (found.select("node", F.col("root").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links; sums of hashes, so no order is needed."""
    hashed = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(hashed, 24)), F.sum(hashed.bitwiseAND(0xFFFFFF))).first())
