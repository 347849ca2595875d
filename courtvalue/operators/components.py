"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtvalue.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links``.

    ``links`` has two columns of one orderable type; rows with nulls don't count. Returns
    (node, component). Each round points the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, which keeps the components and ends with one star for
    each. Rounds go on until the links stay the same. Every step is a grouped minimum or an
    equi-join, so a node with very many links is summed up before the shuffle or split by
    adaptive joins. Each round is cut off with a reliable checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    edges = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(least, "a").where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
