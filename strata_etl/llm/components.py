"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``only_larger`` each node moves its larger neighbours, else its smaller
    ones and itself. Both keep the components as they are.
    """
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if only_larger:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = near.join(least, "node")
    if only_larger:
        moved = moved.where("other > node").select("other", "least")
    else:
        moved = moved.select("other", "least").union(least.select("node", "least"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end has one link, and its smaller end is the larger end of none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of an edge.

    ``edges`` has two columns of ids; direction, repeats and loops don't matter,
    and edges with a null end are ignored. The number of steps grows with the
    logarithm of a component's size, and no step gathers a node's neighbours in
    one place.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    links = links.checkpoint()
    while not _are_stars(links):
        links = _stars(_stars(links, True), False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
