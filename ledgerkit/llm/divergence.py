"""How far the sources of a language lie apart in their choice of terms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import saved

#: Terms are runs of letters: ASCII ones in lower case and all signs beyond ASCII. The rest becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Counts of terms that a task gathers before it passes them on.
HELD_COUNTS = 400_000
#: Cells of the group-term matrix that one task prices.
BLOCK_CELLS = 1 << 16
#: Groups and terms of a leaf of the quadtree, and how often leaves are halved from the roots.
LEAF_GROUPS, LEAF_TERMS, LEVELS = 8, 128, 6
_CELL = ("source", "term", "count")
_PRICED = "lang string, source string, part string, item string, value long"


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every group of ``docs(text, lang, source)``.

    A language keeps the terms that ``min_docs`` of its documents have. In each of its
    sources, and as a whole, a kept term has a smoothed share in billionths; the distance
    of two shares p and q is (p - q)^2 / (p + q), all in whole numbers. Part ``pair``
    ranks the other sources of the language by the summed distance over all kept terms.
    Part ``term`` ranks the ``top_terms`` terms that a source uses most above its language.
    Ties go to the first item by code point.

    The counts form a matrix of groups and terms, mostly zeros, that is cut by terms into
    blocks. In a block a quadtree knows which quadrants hold no count. Two groups are
    compared by walking their parts of the tree together: where both are empty, the
    distance is the same for every term and is multiplied; only leaves with counts are
    compared term by term. Null texts, languages and sources count as empty ones; a source
    without terms is compared too, and repeated rows count each.
    """
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = plain.mapInPandas(_count_terms, "lang string, source string, term binary, count long, docs long")
    cells = saved(
        # One exchange by language and term serves both sums.
        counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .selectExpr("*", "sum(docs) OVER (PARTITION BY lang, term) AS in_docs").where(F.col("in_docs") >= min_docs)
        .select("lang", "source", "term", "count"),
        "terms",
    )
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    kept = cells.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    group = F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))
    languages = saved(
        plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
        .groupBy("lang").agg(F.array_sort(F.collect_list(group)).alias("groups"), F.coalesce(F.first("kept"), F.lit(0)).alias("kept"))
        .withColumn("blocks", F.ceil(F.col("kept") * F.size("groups") / BLOCK_CELLS)),
        "languages",
    )
    blocks = (
        cells.join(languages.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
        .groupBy("lang", "block").agg(F.collect_list(F.struct(*_CELL)).alias("cells"))
        .select("lang", *(F.col("cells")[c].alias(c) for c in _CELL))
    )
    whole = languages.select("lang", "groups", "kept").join(blocks, "lang", "left").select("lang", "groups", "kept", *_CELL)

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.rename(columns={"count": "uses"}).itertuples():
                for found in _priced(row.groups, row.kept, (row.source, row.term, row.uses), top_terms):
                    if len(found):
                        yield found.assign(lang=row.lang)[["lang", "source", "part", "item", "value"]]

    return (
        whole.mapInPandas(price, _PRICED).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .selectExpr("*", "row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank")
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source, summed up before they leave the task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def held() -> Iterator[pd.DataFrame]:
        for (lang, source), (uses, docs) in counts.items():
            if uses:
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(uses), "count": list(uses.values()), "docs": [docs[t] for t in uses]})
        counts.clear()

    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                terms = text.encode().translate(_LETTERS).split()
                uses, docs = counts[lang, source]
                uses.update(terms)
                docs.update(set(terms))
            if sum(len(uses) for uses, _ in counts.values()) > HELD_COUNTS:
                yield from held()
    yield from held()


def _shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / whole)`` by long division, three digits at a time, so that nothing overflows."""
    share, rest = np.divmod(counts, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _priced(groups: list, kept: int, cells: tuple, top_terms: int) -> Iterator[pd.DataFrame]:
    """Summed distances of all pairs of groups over one block of terms, and each group's foremost terms there.

    ``cells`` are the sources, terms and counts of the block's cells; None where a language keeps no term.
    """
    sources = [g["source"] for g in groups]
    used_in, used, uses = cells if cells[0] is not None else ([], [], [])
    terms, column = np.unique(np.array(used, object), return_inverse=True)
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[pd.Index(sources).get_indexer(used_in), column] = uses
    totals = np.array([g["total"] for g in groups], np.int64)
    shares = _shares(counts + 2, np.maximum(totals + 2 * kept, 1)[:, None])
    usual = _shares(counts.sum(0) + 2, np.maximum(totals.sum() + 2 * kept, 1))
    for i, source in enumerate(sources):
        above = np.flatnonzero((counts[i] > 0) & (shares[i] > usual))
        values = _distance(shares[i, above], usual[above])
        # The terms are in order, so a stable sort leaves ties to the first.
        best = np.argsort(-values, kind="stable")[:top_terms]
        yield pd.DataFrame({"source": source, "part": "term", "item": [terms[t].decode() for t in above[best]], "value": values[best]})
    names = np.array(sources, object)
    for first, second, values in pair_distances(counts, shares, _shares(np.int64(2), np.maximum(totals + 2 * kept, 1)) if kept else totals):
        for one, other, table in ((first, second, values), (second, first, values.T)):
            a, b = np.nonzero(np.arange(one.start, one.stop)[:, None] != np.arange(other.start, other.stop))
            yield pd.DataFrame({"source": names[one][a], "part": "pair", "item": names[other][b], "value": table[a, b]})
            if first == second:
                break


def pair_distances(counts: np.ndarray, shares: np.ndarray, unused: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Distances between all groups (rows), summed over the terms (columns), a band of groups against another at a time.

    ``unused`` is each group's share of a term that it doesn't use. Terms are put in order of
    which groups use them, so that empty quadrants are large.
    """
    order = np.lexsort(counts > 0) if counts.size else np.arange(counts.shape[1])
    counts, shares = counts[:, order], shares[:, order]
    tree = _occupied(counts)
    height, width = LEAF_GROUPS << LEVELS, LEAF_TERMS << LEVELS

    def walk(level: int, one: int, other: int, term: int, sums: np.ndarray, first: int, second: int) -> None:
        """Add to ``sums`` the distances between the groups of nodes ``one`` and ``other`` over node ``term``'s terms."""
        tall, wide = LEAF_GROUPS << level, LEAF_TERMS << level
        a, b, t = slice(one * tall, (one + 1) * tall), slice(other * tall, (other + 1) * tall), slice(term * wide, (term + 1) * wide)
        terms = min(t.stop, counts.shape[1]) - t.start
        if terms <= 0 or a.start >= len(counts) or b.start >= len(counts):
            return
        into = sums[a.start - first : a.stop - first, b.start - second : b.stop - second]
        if not tree[level][one, term] and not tree[level][other, term]:
            into += terms * _distance(unused[a, None], unused[b])
        elif level == 0:
            into += _distance(shares[a, None, t], shares[None, b, t]).sum(2)
        else:
            for x in (2 * one, 2 * one + 1):
                for y in (2 * other, 2 * other + 1):
                    for z in (2 * term, 2 * term + 1):
                        walk(level - 1, x, y, z, sums, first, second)

    bands = range(tree[LEVELS].shape[0])
    for one in bands:
        for other in bands[one:]:
            first, second = (slice(n * height, min((n + 1) * height, len(counts))) for n in (one, other))
            sums = np.zeros((first.stop - first.start, second.stop - second.start), np.int64)
            for term in range(-(-counts.shape[1] // width)):
                walk(LEVELS, one, other, term, sums, first.start, second.start)
            yield first, second, sums


def _occupied(counts: np.ndarray) -> list[np.ndarray]:
    """Which quadrants hold a count: leaves first, and each level joins two by two of the one before."""
    tall, wide = LEAF_GROUPS << LEVELS, LEAF_TERMS << LEVELS
    padded = np.zeros((max(1, -(-counts.shape[0] // tall)) * tall, max(1, -(-counts.shape[1] // wide)) * wide), bool)
    padded[: counts.shape[0], : counts.shape[1]] = counts > 0

    def joined(cells: np.ndarray, rows: int, columns: int) -> np.ndarray:
        return cells.reshape(cells.shape[0] // rows, rows, cells.shape[1] // columns, columns).any((1, 3))

    levels = [joined(padded, LEAF_GROUPS, LEAF_TERMS)]
    for _ in range(LEVELS):
        levels.append(joined(levels[-1], 2, 2))
    return levels
