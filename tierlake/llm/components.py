"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import keep


def _to_smallest(edges: DataFrame, of_smaller_only: bool) -> DataFrame:
    """Join every node's neighbours to its smallest neighbour (or itself).

    The smallest is found by an aggregate and joined back, so the neighbours
    of a node with very many are never gathered in one task.
    """
    both = edges if of_smaller_only else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    joined = both.join(least, F.col("u") == F.col("w"))
    if of_smaller_only:
        # u > v: all of u's neighbours and u itself move to the smallest.
        moved = joined.select(F.col("v").alias("u"), "m").unionByName(least.select(F.col("w").alias("u"), "m"))
    else:
        # Only neighbours above u move; the others do so from their own side.
        moved = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), "m")
    return moved.filter(F.col("u") > F.col("m")).select("u", F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``u``, ``v``) except
    the roots, the smallest nodes of their components.

    Alternates two steps that keep components and shorten paths until every
    node is linked to its root alone.  Each round is written to the shared
    folder, so the plan does not grow with the number of rounds.
    """
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = keep(ordered.filter(F.col("u") > F.col("v")).distinct(), "components")
    while True:
        wide = edges.agg(F.count(F.lit(1)), F.countDistinct("u")).first()
        # A forest of stars: one edge for each node, and no root is a leaf.
        if wide[0] == wide[1] and edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = keep(_to_smallest(_to_smallest(edges, False), True), "components")
