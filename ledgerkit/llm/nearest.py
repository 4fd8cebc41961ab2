"""Approximate nearest neighbours by randomly rotated one-bit codes, reranked exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import saved
from ledgerkit.llm.vectors import QUERY_ROWS, by_length, kth_scores, matrix, query_rounds, usable
from ledgerkit.session import scratch_path

#: Bits of a code for each component of a vector.
BITS_PER_COMPONENT = 4
#: How many standard errors an estimate may be off before a neighbour is missed.
ERRORS_ALLOWED = 3.0


@cache
def rotation(size: int, seed: int) -> np.ndarray:
    """A random matrix with orthonormal columns that turns vectors of ``size`` into as many numbers as a code has bits."""
    bits = 8 * max(8, -(-size * BITS_PER_COMPONENT // 8))
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, size)))[0]


def coded(vectors: DataFrame, seed: int = 7) -> DataFrame:
    """The index: ``vectors(vec_id, vector array<double>)`` with ``size``, ``code``, ``length`` and ``agreement``.

    ``code`` packs the signs of the rotated vector, ``length`` is the vector's, and
    ``agreement`` the cosine between the rotated vector and its signs, by which estimates
    from the signs are corrected. Vectors must be finite and not zero.
    """

    @pandas_udf("code binary, length double, agreement double")
    def code(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": [b""] * len(column), "length": 0.0, "agreement": 1.0})
        for size, part in by_length(column.reset_index(drop=True).to_frame("vector")):
            rows = matrix(part["vector"])
            lengths = np.linalg.norm(rows, axis=1)
            turned = rows / lengths[:, None] @ rotation(size, seed).T
            out.loc[part.index, "code"] = pd.Series([row.tobytes() for row in np.packbits(turned > 0, axis=1)], part.index)
            out.loc[part.index, "length"] = lengths
            out.loc[part.index, "agreement"] = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
        return out

    return vectors.select("vec_id", "vector", F.size("vector").alias("size"), code("vector").alias("_c")).select(
        "vec_id", "vector", "size", "_c.*"
    )


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: about the ``k`` nearest candidates of every query by Euclidean distance.

    Both inputs have ``vec_id long`` and ``vector array<double>``. Every candidate is in the
    index. For each query all codes are compared: from the packed signs and two numbers a
    vector, the inner product is estimated and with it the distance, with bounds that hold
    but for rare errors of more than ``ERRORS_ALLOWED`` standard deviations. The k-th least
    upper bound is the cutoff: only candidates whose lower bound reaches it are reranked by
    their true distance, which is what comes back. Ties go to the smaller vec_id.

    Vectors that are null, empty, zero or hold null or non-finite components take no part,
    nor do rows without a vec_id or candidates with the query's own. A query with fewer than
    ``k`` candidates of its length gets all. A repeated query row asks once; repeated
    candidate rows count each.
    """
    spark = candidates.sparkSession
    fit = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    index = saved(coded(candidates.where(fit & F.col("vec_id").isNotNull()).select("vec_id", "vector"), seed), "codes")
    path = scratch_path(spark, "nearest")
    for asked in query_rounds(queries.where(fit)):
        _reranked(asked, index, k, seed).write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, distance double").parquet(path)


def _reranked(asked: pd.DataFrame, index: DataFrame, k: int, seed: int) -> DataFrame:
    parts = {size: (part["vec_id"].to_numpy(), matrix(part["vector"])) for size, part in by_length(asked)}

    def nearest_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: np.full((len(ids), k), -np.inf) for size, (ids, _) in parts.items()}
        for size, at, _, _, most in _squared_distances(parts, batches, seed):
            both = np.concatenate([best[size][at], -most], axis=1)
            best[size][at] = -np.partition(-both, k - 1, axis=1)[:, :k]
        for size, (ids, _) in parts.items():
            yield pd.DataFrame({"query_id": np.repeat(ids, k), "score": best[size].ravel()}).query("score > -inf")

    lists = index.drop("vector").mapInPandas(nearest_bounds, "query_id long, score double")
    cutoffs = kth_scores(lists, k, {size: ids for size, (ids, _) in parts.items()})

    def true_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for size, at, part, least, _ in _squared_distances(parts, batches, seed):
            query, found = np.nonzero((-least >= cutoffs[size][at, None]) & (least < np.inf))
            left, right = parts[size][1][at], matrix(part["vector"])
            for some in range(0, len(query), 100_000):
                q, c = query[some : some + 100_000], found[some : some + 100_000]
                distance = np.sqrt(((left[q] - right[c]) ** 2).sum(1))
                held.append(pd.DataFrame({"query_id": parts[size][0][at][q], "vec_id": part["vec_id"].to_numpy()[c], "distance": distance}))
                if sum(map(len, held)) > 500_000:
                    held = [_foremost(held, k)]
        if held:
            yield _foremost(held, k)

    entries = index.mapInPandas(true_distances, "query_id long, vec_id long, distance double")
    return entries.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank", "vec_id", "distance"
    ).where(F.col("rank") <= k)


def _foremost(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` nearest of each query among what a task has found; no others can be in the result."""
    return pd.concat(found).sort_values(["query_id", "distance", "vec_id"]).groupby("query_id").head(k)


def _squared_distances(parts: dict, batches: Iterator[pd.DataFrame], seed: int) -> Iterator[tuple]:
    """Codes against some queries at a time: vector length, queries, candidates, least and most squared distance.

    A query's distance to itself is infinite.
    """
    for batch in batches:
        for size, part in batch.groupby("size"):
            ids, rows = parts.get(size, ((), None))
            if not len(ids):
                continue
            signs = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in part["code"]]), axis=1).astype(np.float32) * 2 - 1
            lengths, agreement = part["length"].to_numpy(), part["agreement"].to_numpy()
            bits = signs.shape[1]
            error = ERRORS_ALLOWED * np.sqrt(np.maximum(1 - agreement**2, 0) / (bits - 1)) / agreement
            for start in range(0, len(ids), QUERY_ROWS):
                at = slice(start, start + QUERY_ROWS)
                asked = np.linalg.norm(rows[at], axis=1)[:, None]
                turned = (rows[at] / asked @ rotation(size, seed).T).astype(np.float32)
                cosine = turned @ signs.T / (np.sqrt(bits) * agreement)
                own = ids[at, None] == part["vec_id"].to_numpy()
                least, most = (
                    np.where(own, np.inf, asked**2 + lengths**2 - 2 * asked * lengths * np.clip(cosine + off, -1, 1)) for off in (error, -error)
                )
                yield size, at, part, least, most
