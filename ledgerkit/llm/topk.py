"""Exact top-k search by inner product in three phases with one threshold for all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import saved
from ledgerkit.llm.vectors import QUERY_ROWS, by_length, kth_scores, matrix, query_rounds
from ledgerkit.session import scratch_path


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest integer inner products of every query.

    Both inputs have ``vec_id long`` and ``vector array<long>``. Ties go to the smaller
    vec_id; candidates with the query's own vec_id do not count; all, if fewer than ``k``.
    Vectors of another length than the query's are not compared. A repeated query row asks
    once; repeated candidate rows count each; rows without a vec_id take no part.

    The candidates are stored once, and the queries go round them, many at a time.
    Phase 1: every task lists its k best scores for each query, as numbers alone. Phase 2:
    the k-th best of these lists is a safe cutoff, which goes back to all tasks. Phase 3:
    the tasks return just the entries at or above it, with exact scores, and the ranks are
    taken among those. Scores are first estimated in single precision; the cutoff is
    lowered by the largest error that this can make.
    """
    spark = candidates.sparkSession
    held = saved(candidates.where("vec_id IS NOT NULL").select("vec_id", "vector"), "candidates")
    path = scratch_path(spark, "top-k")
    for asked in query_rounds(queries):
        _best(asked, held, k).write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def _best(asked: pd.DataFrame, held: DataFrame, k: int) -> DataFrame:
    """The three phases for one round of queries."""
    parts = {size: (part["vec_id"].to_numpy(), matrix(part["vector"], np.int64)) for size, part in by_length(asked)}

    def local_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: np.full((len(ids), k), -np.inf) for size, (ids, _) in parts.items()}
        for size, at, _, scores, error in _estimated(parts, batches):
            both = np.concatenate([best[size][at], scores - error[:, None]], axis=1)
            best[size][at] = -np.partition(-both, k - 1, axis=1)[:, :k]
        for size, (ids, _) in parts.items():
            yield pd.DataFrame({"query_id": np.repeat(ids, k), "score": best[size].ravel()}).query("score > -inf")

    lists = held.mapInPandas(local_lists, "query_id long, score double")
    cutoffs = kth_scores(lists, k, {size: ids for size, (ids, _) in parts.items()})

    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, at, part, scores, error in _estimated(parts, batches):
            enough = (scores + error[:, None] >= cutoffs[size][at, None]) & (scores > -np.inf)
            query, found = np.nonzero(enough)
            left, right = parts[size][1][at], matrix(part["vector"], np.int64)
            for some in range(0, len(query), 100_000):
                q, c = query[some : some + 100_000], found[some : some + 100_000]
                exact = np.einsum("ij,ij->i", left[q], right[c])
                yield pd.DataFrame({"query_id": parts[size][0][at][q], "vec_id": part["vec_id"].to_numpy()[c], "score": exact})

    entries = held.mapInPandas(sufficient, "query_id long, vec_id long, score long")
    return entries.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def _estimated(parts: dict, batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each batch against some queries at a time: vector length, queries, candidates, scores, largest errors.

    Scores are in single precision; a query's score with itself is -inf.
    """
    for batch in batches:
        for size, part in by_length(batch):
            ids, rows = parts.get(size, ((), None))
            right = matrix(part["vector"], np.float32)
            longest = np.sqrt((right.astype(np.float64) ** 2).sum(1).max())
            for start in range(0, len(ids), QUERY_ROWS):
                at = slice(start, start + QUERY_ROWS)
                left = rows[at].astype(np.float64)
                scores = left.astype(np.float32) @ right.T
                scores[ids[at, None] == part["vec_id"].to_numpy()] = -np.inf
                yield size, at, part, scores, (size + 2) * 2.0**-23 * np.sqrt((left**2).sum(1)) * longest
