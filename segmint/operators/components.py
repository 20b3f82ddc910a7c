"""Groups of names that links connect, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.sources.sinks import cut_lineage


def smallest_connected(links: DataFrame) -> DataFrame:
    """``name, smallest``: each name in the two columns of ``links`` and the smallest one connected to it.

    Every pass hangs a name's larger neighbours, then its smaller ones, on the
    smallest of them until the graph is made of stars. The number of passes grows
    with the logarithm of the longest chain. Names only ever meet a minimum, so
    one with millions of links is pre-aggregated like any other.
    """
    a, b = (F.col(c) for c in links.columns)
    graph = cut_lineage(links.select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower"), a.isNull().alias("_n"), b.isNull().alias("_m"))
                        .where("not _n and not _m and upper <> lower").select("upper", "lower").distinct())

    def state(g: DataFrame) -> tuple:
        return tuple(g.agg(F.count("*"), F.sum(F.xxhash64("upper", "lower").cast("decimal(38,0)"))).first())

    seen = state(graph)
    while seen[0]:
        sides = graph.select(F.col("upper").alias("name"), F.col("lower").alias("other")).unionByName(
            graph.select(F.col("lower").alias("name"), F.col("upper").alias("other")))
        centre = sides.groupBy("name").agg(F.min("other").alias("best")).select("name", F.least("name", "best").alias("best"))
        hung = sides.where("other > name").join(centre, "name").select(F.col("other").alias("upper"), F.col("best").alias("lower")).distinct()
        best = hung.groupBy("upper").agg(F.min("lower").alias("best"))
        below = hung.join(best, "upper").where("lower <> best").select(F.col("lower").alias("upper"), F.col("best").alias("lower"))
        graph = cut_lineage(below.unionByName(best.select("upper", F.col("best").alias("lower"))).distinct())
        now = state(graph)
        if now == seen:
            break
        seen = now
    return graph.select(F.col("upper").alias("name"), F.col("lower").alias("smallest")).unionByName(
        graph.select(F.col("lower").alias("name"), F.col("lower").alias("smallest")).distinct())
