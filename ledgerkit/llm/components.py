"""Connected components of a distributed graph by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a long, b long)``; nodes with equal roots are connected.

    In each pass every node moves to the neighbour (or itself) with the least hash, and
    the edges are redrawn between those representatives. The graph shrinks by a constant
    factor on average, so about log(n) passes remain, each a partial aggregate and two
    joins; no component or list of nodes ever meets in one task. Loops and repeated
    edges are ignored; an empty table gives an empty result.
    """
    edges = saved(_distinct_edges(edges, "a", "b"), "edges")
    moves = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        move = saved(
            nearest.select(
                F.col("a").alias("node"),
                F.when(F.xxhash64("a") <= F.xxhash64("b"), F.col("a")).otherwise(F.col("b")).alias("root"),
            ),
            "moves",
        )
        moves.append(move)
        redrawn = (
            edges.join(move.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        )
        edges = saved(_distinct_edges(redrawn, "ra", "rb"), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        found = moves.pop().join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
    return saved(found, "components")


def _distinct_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join, in place, the sets that ``labels`` points at (least member first) along links a-b."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further
