"""Vectors in blocks, so that many are compared in one matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import saved

#: Numbers that the vectors of one round of queries hold; they go to every task.
ROUND_NUMBERS = 1 << 21
#: Queries of a round that a task compares at once.
QUERY_ROWS = 512


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(column: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    return np.stack(column.to_numpy()).astype(dtype) if len(column) else np.zeros((0, 0), dtype)


def by_length(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows grouped by the length of their ``vector``."""
    return iter(rows.groupby(rows["vector"].map(len))) if len(rows) else iter(())


def query_rounds(queries: DataFrame, numbers: int = ROUND_NUMBERS) -> Iterator[pd.DataFrame]:
    """``queries(vec_id, vector)`` in rounds of about ``numbers`` vector components, one at least.

    The searched table stays where it is and each round of queries is sent to it, so what
    is stored does not grow with the number of queries. A vec_id asks once, with its least
    vector if it has several; rows without a vec_id ask nothing.
    """
    asked = saved(queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    held = asked.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    rounds = max(1, -(-held // numbers))
    for number in range(rounds):
        yield asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).toArrow().to_pandas()


def kth_scores(lists: DataFrame, k: int, ids: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each query of a round the ``k``-th highest score of ``lists(query_id, score)``; -inf if there are fewer.

    ``ids`` holds the round's queries by vector length, and so does the result.
    """
    ranked = lists.selectExpr("query_id", "score", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC) AS place")
    found = ranked.where(F.col("place") == k).select("query_id", "score").toArrow().to_pandas().set_index("query_id")["score"]
    return {size: found.reindex(part).fillna(-np.inf).to_numpy() for size, part in ids.items()}
