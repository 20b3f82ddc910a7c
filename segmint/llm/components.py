"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stage


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (its first two columns, long ids) with the smallest id it reaches.

    Returns ``node, component``, one row per node that has a link to another
    node. Self-links, repeated links and links with a null end are ignored.

    Each round points the larger neighbours of a node at its smallest
    neighbour, then the smaller ones; a chain of n links takes about log n
    rounds. A round only takes minima per node and joins them back, so no
    neighbourhood is gathered in one place.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = stage(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), a.alias("_a"), b.alias("_b"))
                  .where("_a is not null and _b is not null and high <> low").select("high", "low").distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        links = stage(small, "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
