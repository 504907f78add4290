"""Connected components of a graph that is only ever held as an edge table.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire every node towards its smallest neighbour
until each component is a star around its smallest node. Minima are aggregated
before the shuffle and joined back, so a hub with many edges is split like any
other skewed join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.storage import saved


def _stars(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node known to u."""
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return _stars(both, least).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (_stars(edges, least).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to one row (node, component) for each node that an
    edge names; the component is its smallest node. Edges from a node to
    itself and repeated edges change nothing."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, edges = None, saved(edges, "edges")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, edges = now, saved(_small_star(_large_star(edges)), "stars")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
