"""Connected components of a graph that lies in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamflow.llm.scratch import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) of all nodes with an edge.

    ``edges`` has the integer columns ``a`` and ``b``, in any order and with repeats.  Each round
    moves neighbours to the smallest id around a node, first from the larger ones and then from
    the smaller ones, until every component is a star.  The rounds grow with the logarithm of
    the graph.  A node's edges are never gathered in one place: they are aggregated and joined.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(links):
        around = links.union(links.select("b", "a"))
        low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = around.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("edge"))
        links = cut_lineage(moved.select("edge.a", F.col("edge.low").alias("b")).where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """True if every node has one smaller neighbour or is only ever the smaller one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(links.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where("below + above > 1").isEmpty()


def local_roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column of a small boolean matrix is connected to.

    Rows have ``ids`` and columns ``others``.  A symmetric matrix with the same ids on both sides
    gives the components of an ordinary graph.
    """
    roots, other_roots = ids.copy(), others.copy()
    left = linked.any(axis=1)
    while left.any():
        rows, columns = np.zeros(len(ids), dtype=bool), np.zeros(len(others), dtype=bool)
        edge = rows.copy()
        edge[left.argmax()] = True
        while edge.any():
            rows |= edge
            new = linked[edge].any(axis=0) & ~columns
            columns |= new
            edge = linked[:, new].any(axis=1) & ~rows
        low = min(ids[rows].min(), others[columns].min())
        roots[rows], other_roots[columns] = low, low
        left &= ~rows
    return roots, other_roots
