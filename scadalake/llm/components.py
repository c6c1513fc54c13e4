"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scadalake.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has the columns ``a`` and ``b``. Every round ties each node's
    neighbours to the smallest of them, first the larger neighbours, then the
    smaller ones, until all nodes hang on the smallest node of their
    component. That takes few rounds even for long chains, and a node with
    very many links is summed up before it is shuffled.
    """
    links = scratch.table(_downward(links), "links")
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
        links = scratch.table(_smaller_neighbours(_larger_neighbours(links)), "links")


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; loops are left out."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(smallest, F.col("b") == F.col("node"), "left")
    return _downward(
        joined.select("a", F.coalesce("least", "b").alias("b")).unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    )


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(smallest, F.col("a") == F.col("node"))
    return _downward(
        joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    )
