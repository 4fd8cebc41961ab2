"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import saved

#: A source's ranks fall into STEP * STEP places; the place where its sample ends is found in two steps.
STEP = 4096
#: Documents after that place that are tried, in order, for what the sample still lacks.
TRIED = 10_000
#: Documents among which the sum that comes nearest to what is still lacking then is looked for.
COMBINED = 200
#: The words of a text lie between these characters: space and tab to carriage return.
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source's key without nulls, so that rows without a source join as one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _place(doc_id: Column, size: Column, seed: int) -> Column:
    """A document's place in its source's sample, from 0 to 1: random odds over inclusion odds, as a share.

    The inclusion odds follow from the columns ``share``, ``typical`` and ``scale`` of the
    plan: a document shorter than is typical of its source is taken less often, in
    proportion, and the others more often instead.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    wanted = F.col("share") * F.col("scale") * _fullness(size)
    included = F.least(wanted, F.lit(0.999999))
    rank = chance / (1 - chance) / (included / (1 - included))
    return F.when(F.col("share") > 0, rank / (1 + rank))


def _fullness(size: Column) -> Column:
    """A document's size over the ``typical`` one of its source, 1 at most; texts without words count as one word."""
    return F.least(F.greatest(size, F.lit(1)) / F.col("typical"), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], growth: float, max_copies: int) -> DataFrame:
    """``(source_key, source_size, target)`` for each source of ``sizes(source, source_key, size)``.

    The sources, by code point and null last, take the weights in turn. All targets
    together are ``growth`` times all sizes. A target stops at ``max_copies`` times its
    source; what is over goes to the others by weight. The windows hold one row a source.
    """
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    weighted = sources.selectExpr(
        "*", "row_number() OVER (ORDER BY source ASC NULLS LAST) - 1 AS place", f"source_size * {float(max_copies)}D AS most"
    ).withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("place", F.lit(len(weights))).cast("int")))
    # In order of how soon they are full, every source gets the level that is left for it and the
    # later ones if all before are full. The level rises until the first that stays below its limit.
    soonest = "OVER (ORDER BY most / weight, place)"
    levelled = weighted.selectExpr(
        "*",
        f"({growth}D * sum(source_size) OVER () - (sum(most) {soonest} - most))"
        f" / (sum(weight) OVER () - (sum(weight) {soonest} - weight)) AS level",
    )
    return levelled.selectExpr(
        "source_key", "source_size", "least(most, weight * greatest(max(level) OVER (), 0D)) AS target"
    )


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), growth: float = 1.5, max_copies: int = 2, seed: int = 11
) -> DataFrame:
    """How each source of ``docs(doc_id, text, source)`` is sampled, one row a source.

    Every document gets the whole copies that its source's rate allows for sure. For the
    rest, documents are ranked by ``_place`` and taken in that order up to the wanted words.
    One that overshoots is passed over, and of the next ``TRIED`` those that fit are taken;
    what they leave open is closed as nearly as ``COMBINED`` of them can. Rows that share a
    doc_id are taken together.
    Columns: source_key, source_size, target, whole, share, typical, scale, end_place, extra_ids.
    """
    sizes = saved(
        docs.select("doc_id", "source", source_key(docs["source"]).alias("source_key"), word_count(docs["text"]).alias("size")),
        "sizes",
    )
    typical = sizes.groupBy("source_key").agg(F.greatest(F.avg("size"), F.lit(1.0)).alias("typical"))
    scales = sizes.join(typical, "source_key").groupBy("source_key").agg(
        F.first("typical").alias("typical"), (F.sum("size") / F.greatest(F.sum(F.col("size") * _fullness(F.col("size"))), F.lit(1.0))).alias("scale")
    )
    rates = saved(
        source_targets(sizes, weights, growth, max_copies).join(scales, "source_key")
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.least(F.floor("rate"), F.lit(max_copies)).cast("long"))
        .withColumn("share", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
        .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .drop("rate"),
        "rates",
    )
    placed = sizes.join(rates.where("share > 0"), "source_key").select(
        "source_key", "doc_id", "size", "wanted", _place(F.col("doc_id"), F.col("size"), seed).alias("place")
    ).withColumn("step", _step(F.col("place")))
    coarse = _last_step(placed.select("source_key", "size", "wanted", F.floor(F.col("step") / STEP).alias("step")))
    within = placed.join(coarse.withColumnRenamed("step", "coarse").drop("wanted"), "source_key").where(F.floor(F.col("step") / STEP) == F.col("coarse"))
    ends = _last_step(within.select("source_key", "size", (F.col("wanted") - F.col("before")).alias("wanted"), "step")).withColumnRenamed("step", "end")
    ends = saved(ends, "ends")
    beside = placed.drop("wanted").join(ends, "source_key")
    # The last documents before the end may be changed for others as well.
    loose = (
        beside.where("step < end").selectExpr("source_key", "step", "row_number() OVER (PARTITION BY source_key ORDER BY place DESC) AS turn")
        .where(F.col("turn") <= COMBINED // 2).groupBy("source_key").agg(F.min("step").alias("end_place"))
    )
    ends = saved(ends.join(loose, "source_key", "left").select("source_key", F.coalesce("end_place", "end").alias("end_place")), "ends")
    later = (
        beside.join(ends, "source_key").where("step >= end_place AND doc_id IS NOT NULL").groupBy("source_key", "doc_id").agg(
            F.sum("size").alias("size"), F.min("place").alias("place"), F.first(F.col("wanted") - F.col("before")).alias("gap"),
            F.sum(F.when(F.col("step") < F.col("end"), F.col("size")).otherwise(0)).alias("loose"),
        )
        .selectExpr("*", "row_number() OVER (PARTITION BY source_key ORDER BY place, doc_id) AS turn").where(F.col("turn") <= TRIED)
        .groupBy("source_key").agg(
            (F.first("gap") + F.sum("loose")).alias("gap"), F.array_sort(F.collect_list(F.struct("turn", "doc_id", "size"))).alias("later")
        )
    )
    fitting = pandas_udf(_fitting, "array<long>")
    extra = later.select("source_key", fitting("gap", F.transform("later", lambda x: x["doc_id"]), F.transform("later", lambda x: x["size"])).alias("extra_ids"))
    return saved(
        rates.drop("wanted").join(ends, "source_key", "left").join(extra, "source_key", "left"),
        "mixing-plan",
    )


def _step(place: Column) -> Column:
    return F.floor(place * (STEP * STEP)).cast("long")


def _last_step(rows: DataFrame) -> DataFrame:
    """For each source of ``rows(source_key, size, wanted, step)`` the first step that its wanted words don't cover whole.

    ``before`` is what the earlier steps hold. A source whose steps are all covered ends after the last.
    """
    filled = rows.groupBy("source_key", "step").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted")).selectExpr(
        "*", "sum(words) OVER (PARTITION BY source_key ORDER BY step) AS up_to"
    )
    return filled.groupBy("source_key").agg(
        F.coalesce(F.min(F.when(F.col("up_to") > F.col("wanted"), F.col("step"))), F.max("step")).alias("step"),
        F.coalesce(F.min(F.when(F.col("up_to") > F.col("wanted"), F.col("up_to") - F.col("words"))), F.max(F.col("up_to") - F.col("words"))).alias("before"),
        F.first("wanted").alias("wanted"),
    )


def _fitting(gaps: pd.Series, ids: pd.Series, sizes: pd.Series) -> pd.Series:
    """The ids of each row that fill its gap: in turn, those that fit.

    If these leave a gap, the last of them and the shortest of the others are combined anew.
    """
    chosen = []
    for gap, docs, words in zip(gaps, ids, sizes):
        taken, passed = [], []
        for doc, size in zip(docs, words):
            fits = size <= gap
            (taken if fits else passed).append((int(size), doc))
            gap -= size if fits else 0
        if gap >= 1 and passed:
            kept, again = taken[: -COMBINED // 2], taken[-COMBINED // 2 :]
            undone = sum(size for size, _ in again)
            again += sorted(passed)[: COMBINED // 2]
            total = gap + undone
            taken = kept + [again[i] for i in _nearest_sum([size for size, _ in again], total)]
        chosen.append([doc for _, doc in taken])
    return pd.Series(chosen, dtype=object)


def _nearest_sum(sizes: list[int], wanted: float) -> list[int]:
    """The places of those sizes whose sum is nearest to ``wanted``; bit n of a number says whether they can add up to n."""
    most = (1 << int(2 * wanted) + 1) - 1
    sums = [1]
    for size in sizes:
        sums.append((sums[-1] | sums[-1] << size) & most if size <= 2 * wanted else sums[-1])
    below = sums[-1] & (1 << int(wanted) + 1) - 1
    above = sums[-1] >> int(wanted) + 1
    total = below.bit_length() - 1
    if above:
        over = int(wanted) + (above & -above).bit_length()
        total = over if over - wanted < wanted - total else total
    found = []
    for at in range(len(sizes) - 1, -1, -1):
        if not sums[at] >> total & 1:
            found.append(at)
            total -= sizes[at]
    return found


def with_copies(docs: DataFrame, plan: DataFrame, into: str = "copies", seed: int = 11, size: Column | None = None) -> DataFrame:
    """``docs`` with ``into``, the copies of each document that the mix takes (0 for none).

    The number follows from the doc_id, the ``size`` in words (counted in ``text`` unless
    given) and the source's row of ``plan``, so no text is moved for it; repeated rows get
    equal copies. All other columns stay as they are.
    """
    words = word_count(docs["text"]) if size is None else size
    bare = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_doc"), words.alias("_size"), source_key(docs["source"]).alias("source_key"))
    joined = bare.join(plan, "source_key")
    doc_id = F.col("_doc.doc_id")
    sampled = (_step(_place(doc_id, F.col("_size"), seed)) < F.col("end_place")) | F.array_contains("extra_ids", doc_id.cast("long"))
    copies = F.col("whole") + F.coalesce(sampled, F.col("_size") < 0).cast("long")
    return joined.select(*(F.col(f"_doc.`{c}`") for c in docs.columns if c != into), copies.alias(into))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mixing_plan(docs, **options)`` takes it.

    Null and empty texts have no words, so they come with their source's sure copies or
    by chance. An empty table stays empty.
    """
    plan = mixing_plan(docs, **options)
    counted = with_copies(docs, plan, "_copies", options.get("seed", 11)).where("_copies > 0")
    return counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).drop("_copies", "_copy")
