"""Near-duplicate embeddings by NN-descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import saved
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.vectors import by_length, matrix, usable

#: Neighbours that a vector's list keeps at first of its own component and of all others, and how many vectors a first comparison holds.
NEIGHBOURS, CHUNK = 10, 256
#: A list that links alone fill is doubled up to this size. Further links within a component are counted in the end, unlisted.
MOST_NEIGHBOURS = 80
#: Random orders in which vectors are first compared with those beside them.
ORDERS = 4
#: The audit compares so many vectors with all others, four times as many each time that they have too few links, up to a limit.
AUDITED, ENOUGH_LINKS, MOST_AUDITED = 256, 200, 4096
#: The share of audited links that must be found.
WANTED_RECALL = 0.98
#: Members of a component that are compared in one block.
BLOCK = 2048
_EDGES = "a long, b long, similarity double, own boolean, room int"


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, most_rounds: int = 8, seed: int = 3) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link at a cosine of ``threshold`` or more; ``n_links`` counts the other rows
    linked directly and ``component_id`` is the least vec_id that links lead to. Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing.

    Equal vectors are joined first and carry their number. A neighbour graph starts from
    vectors that random projections put side by side; then every vector's neighbours are
    compared with each other, and each keeps the best it has met. A list that is full of
    links is enlarged. Links join components after every round. A dense component would fill
    its members' lists however large, so each vector also lists the best of other
    components; that place is free again once those are joined. Rounds go on while they join
    anything, and after that until an audit finds enough of its links within components. It
    compares a sample with all vectors, as large a one as it takes to see ``ENOUGH_LINKS``,
    up to ``MOST_AUDITED``. If ``most_rounds`` more rounds don't satisfy it, that is an error.
    Components are then compared block by block and their links counted, not listed.
    """
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    fit = numbers.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    same = saved(
        fit.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    audit = _audit_links(same, threshold)
    grouped = same.withColumn("root", F.col("id"))
    graph, number, idle, recall = None, 0, 0, 0.0
    while recall < WANTED_RECALL:
        if idle > most_rounds:
            raise RuntimeError(f"{number} rounds found only {recall:.1%} of the audited links; allow more rounds or longer lists")
        beside = _side_by_side(grouped, seed + number)
        graph = _improved(_top(graph.union(beside) if graph else beside, threshold), grouped, seed + number, threshold)
        links = graph.where(~F.col("own") & (F.col("similarity") >= threshold))
        joined = _joined(grouped, links)
        number += 1
        if joined:
            grouped, idle = joined, 0
            graph = _between(graph, grouped).select(
                "a", "b", "similarity", (F.col("root_a") == F.col("root_b")).alias("own"), "room"
            )
            continue
        idle += 1
        if number > 1:
            recall = _recall(grouped, audit)
    linked = _links_in_components(_joined(grouped, audit) or grouped, threshold)
    counted = same.select("id", "copies", "vector").join(linked, "id", "left").select(
        "id", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root")
    )
    named = saved(counted, "linked")
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = named.join(least, "root").select("vector", "n_links", "component_id")
    return (
        numbers.join(found, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )


def _units(column: pd.Series) -> np.ndarray:
    """Rows of length 1; scaled first, so that tiny and huge components neither vanish nor overflow."""
    rows = matrix(column)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(ids: np.ndarray, roots: np.ndarray, near: np.ndarray, keep: int) -> pd.DataFrame:
    """The ``keep`` most similar others of each row, in its own component and outside, as edges."""
    np.fill_diagonal(near, -2)
    keep = min(keep, len(ids) - 1)
    row = np.repeat(np.arange(len(ids)), keep)
    same_root = roots[:, None] == roots
    found = []
    for own in (True, False):
        allowed = np.where(same_root == own, near, -2)
        other = np.argpartition(-allowed, keep - 1, axis=1)[:, :keep].ravel()
        edges = pd.DataFrame({"a": ids[row], "b": ids[other], "similarity": allowed[row, other], "own": own, "room": NEIGHBOURS})
        found.append(edges[edges["similarity"] > -2])
    return pd.concat(found)


def _top(edges: DataFrame, threshold: float) -> DataFrame:
    """Each vector's lists: its best edges within its component, and as many that leave it.

    A list has ``room`` for so many; if as many are links, twice that, up to ``MOST_NEIGHBOURS``.
    """
    pairs = edges.groupBy("a", "b", "own").agg(F.max("similarity").alias("similarity"), F.max("room").alias("room"))
    listed = "OVER (PARTITION BY a, own)"
    ranked = pairs.selectExpr(
        "a", "b", "similarity", "own", f"max(room) {listed} AS room", f"count_if(similarity >= {threshold}D) {listed} AS links",
        "row_number() OVER (PARTITION BY a, own ORDER BY similarity DESC, b) AS place",
    ).withColumn("room", F.when(F.col("links") >= F.col("room"), F.least(2 * F.col("room"), F.lit(MOST_NEIGHBOURS))).otherwise(F.col("room")))
    return saved(ranked.where("place <= room").select("a", "b", "similarity", "own", "room"), "neighbours")


def _between(edges: DataFrame, grouped: DataFrame) -> DataFrame:
    """``edges`` with the components ``root_a`` and ``root_b`` of their ends."""
    ends = grouped.select("id", "root")
    return edges.join(ends.toDF("a", "root_a"), "a").join(ends.toDF("b", "root_b"), "b")


def _joined(grouped: DataFrame, links: DataFrame) -> DataFrame | None:
    """``grouped`` with the components joined that ``links`` lead between; None if there are none."""
    crossing = saved(_between(links, grouped).where("root_a != root_b").select("root_a", "root_b").distinct(), "crossing")
    if crossing.isEmpty():
        return None
    moved = connected_components(crossing.toDF("a", "b")).toDF("root", "_joined")
    return saved(grouped.join(moved, "root", "left").select("id", "vector", "copies", F.coalesce("_joined", "root").alias("root")), "grouped")


def _side_by_side(grouped: DataFrame, seed: int) -> DataFrame:
    """Edges from ``ORDERS`` random orders: signs of random projections, cut into chunks of equal size."""

    @pandas_udf("array<long>")
    def places(column: pd.Series) -> pd.Series:
        out = np.zeros((len(column), ORDERS), np.int64)
        sizes = column.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            planes = np.random.default_rng(seed).normal(size=(size, ORDERS * 24))
            signs = (_units(column.iloc[rows]) @ planes > 0).reshape(-1, ORDERS, 24)
            out[rows] = (size << 24) + signs @ (1 << np.arange(24))
        return pd.Series(list(out))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                chunk = batch.iloc[at : at + CHUNK]
                for _, part in chunk.groupby(chunk["vector"].map(len)):
                    if len(part) > 1:
                        units = _units(part["vector"])
                        yield _best(part["id"].to_numpy(), part["root"].to_numpy(), units @ units.T, NEIGHBOURS)

    placed = grouped.select("id", "root", "vector", F.posexplode(places("vector")).alias("turn", "place"))
    ordered = placed.repartitionByRange("turn", "place", "id").sortWithinPartitions("turn", "place", "id")
    return ordered.select("id", "root", "vector").mapInPandas(compare, _EDGES)


def _improved(graph: DataFrame, grouped: DataFrame, seed: int, threshold: float) -> DataFrame:
    """One round: the neighbours of every vector, in both directions, are compared with each other.

    A vector that very many have as a neighbour meets them in groups of about 4 * NEIGHBOURS,
    dealt anew each round.
    """
    both = graph.select("a", "b").union(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    sizes = both.groupBy("a").agg(F.ceil(F.count("*") / (4 * NEIGHBOURS)).alias("groups"))
    met = (
        both.join(sizes, "a").withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "b"), F.col("groups")))
        .join(grouped.select(F.col("id").alias("b"), "root", "vector"), "b")
        .groupBy("a", "part").agg(F.collect_list(F.struct("b", "root", "vector")).alias("met")).select("met")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for met in batch["met"]:
                sizes = {len(m["vector"]) for m in met}
                for size in sizes:
                    part = [m for m in met if len(m["vector"]) == size]
                    if len(part) > 1:
                        units = _units(pd.Series([m["vector"] for m in part]))
                        ids, roots = (np.array([m[name] for m in part]) for name in ("b", "root"))
                        out.append(_best(ids, roots, units @ units.T, 3))
            if out:
                # Of what this batch found, a vector's lists can take only the best.
                found = pd.concat(out).drop_duplicates(["a", "b"]).sort_values("similarity", ascending=False)
                yield found.groupby(["a", "own"]).head(NEIGHBOURS)

    return _top(graph.union(met.mapInPandas(compare, _EDGES)), threshold)


def _audit_links(same: DataFrame, threshold: float) -> DataFrame:
    """All links ``(a, b)`` of a sample of vectors, chosen by hash, from a comparison with every vector."""
    size = AUDITED
    while True:
        chosen = same.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(size).toArrow().to_pandas()
        links = saved(same.select("id", "vector").mapInPandas(_links_with(chosen, threshold), "a long, b long"), "audit")
        if len(chosen) < size or size >= MOST_AUDITED or not size or links.count() >= ENOUGH_LINKS:
            return links
        size *= 4


def _links_with(chosen: pd.DataFrame, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compares every vector of a task with the ``chosen`` ones."""
    asked = {size: (part["id"].to_numpy(), _units(part["vector"])) for size, part in by_length(chosen)}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in by_length(batch):
                ids, units = asked.get(size, (None, None))
                for at in range(0, len(part) if units is not None else 0, 1000):
                    some = part.iloc[at : at + 1000]
                    a, b = np.nonzero(units @ _units(some["vector"]).T >= threshold)
                    yield pd.DataFrame({"a": ids[a], "b": some["id"].to_numpy()[b]}).query("a != b")

    return compare


def _recall(grouped: DataFrame, audit: DataFrame) -> float:
    """The share of audited links that lie within a component."""
    within = F.avg((F.col("root_a") == F.col("root_b")).cast("double"))
    share = _between(audit, grouped).agg(within).first()[0]
    return 1.0 if share is None else share


def _links_in_components(members: DataFrame, threshold: float) -> DataFrame:
    """``(id, root, others)``: how many rows each member of a component links with, copies counted.

    A component is cut into blocks; each pair of blocks is compared in one task, and only
    the counts leave it.
    """
    members = saved(members.select("id", "root", "vector", "copies"), "members")
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    dealt = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    left = dealt.withColumn("other", F.explode(blocks)).select("root", "block", "other", "id", "vector", F.lit(0).alias("copies"), F.lit(True).alias("asks"))
    right = dealt.withColumn("asker", F.explode(blocks)).select("root", F.col("asker").alias("block"), F.col("block").alias("other"), "id", "vector", "copies", F.lit(False).alias("asks"))
    met = left.union(right).groupBy("root", "block", "other").agg(F.collect_list(F.struct("id", "vector", "copies", "asks")).alias("met"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for root, met in zip(batch["root"], batch["met"]):
                rows = pd.DataFrame(list(met))
                asks, held = rows[rows["asks"]], rows[~rows["asks"]]
                if asks.empty or held.empty:
                    continue
                near = _units(asks["vector"]) @ _units(held["vector"]).T >= threshold
                near &= asks["id"].to_numpy()[:, None] != held["id"].to_numpy()
                yield pd.DataFrame({"id": asks["id"].to_numpy(), "root": root, "others": near @ held["copies"].to_numpy()})

    counts = met.select("root", "met").mapInPandas(count, "id long, root long, others long")
    return counts.groupBy("id", "root").agg(F.sum("others").alias("others"))
