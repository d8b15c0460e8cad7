"""Connected components of a graph held in a DataFrame.

Large-star and small-star steps take turns: each replaces links by links to
a smaller node until every component is a star around its smallest node.
The number of links never grows, and no node's links are gathered in one
place; only minima are, which are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Each link once, as (a, b) with a > b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return _toward_smaller(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _toward_smaller(moved.union(least.select("a", F.col("m").alias("b"))))


def connect(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of ``links`` (a, b); the root is the component's smallest node.

    Each step is written to the checkpoint folder, so its lineage stays short
    and a lost executor costs no earlier step.  Null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = _toward_smaller(links.where("a is not null and b is not null")).checkpoint()
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        # Done once no node is both below another and above a third or linked twice.
        roots = links.select(F.col("b").alias("a")).distinct()
        if links.join(roots, "a", "left_semi").isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )
