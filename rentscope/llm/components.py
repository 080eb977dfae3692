"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has the bigint columns ``a`` and ``b``. The result has one row
    ``(node, component)`` for each node that is not itself the smallest of its
    component; loops and rows with a NULL end are ignored, so a graph without
    edges gives an empty table.

    Each round replaces the neighbours of every node by links to the smallest
    of them, first for its larger and then for its smaller neighbours, until
    every component is a star around its smallest node. The number of rounds
    grows with the logarithm of a component's size. Minima are combined before
    the shuffle and the joins are plain equi-joins, so Spark can split the rows
    of a node that has very many neighbours.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = _stored(links)
    while state[0]:
        links, after = _stored(_link_smaller(_link_larger(links)))
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it, or to itself."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return (
        links.join(lowest, links.b == lowest.node, "left")
        .select("a", F.coalesce("low", "b").alias("b"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return (
        links.join(lowest, links.a == lowest.node)
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
        .distinct()
    )


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the links and sum them up, so that two equal rounds can be told."""
    stored = written(links, "links")
    row = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return stored, tuple(row)
