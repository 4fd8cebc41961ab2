"""Shards of near-equal bytes by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import running_numbers, saved

#: From this share of a shard on, a text is placed by name, as no median could balance it; so at most shards * 1000 are.
HEAVY_SHARE = 0.001
#: A text whose copies outweigh a shard is dealt in so many parts.
GIANT_PARTS = 1000
#: The order within a node has this many bits, found from the highest down in such steps.
ORDER_BITS, STEP_BITS = 48, 12
DIMENSIONS = ("length", "language", "origin")
_KEY = ("text_hash", "text_crc32", "size")


def _axis(value: Column) -> Column:
    """A text value as a place in [0, 1), equal for equal values; nulls share 0."""
    return F.coalesce(F.pmod(F.xxhash64(value.cast("string")), F.lit(1 << 30)) / float(1 << 30), F.lit(0.0))


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text, lang, source)``.

    Sizes are the UTF-8 bytes of the text plus 1; a null text counts as empty. Equal texts
    share a shard, so copies stay together. Their summed weights lie in a space of length,
    language and source. A node that stands for several shards is split along its widest
    dimension at the weighted median (ties by a hash of the text), until each leaf holds
    one shard's bytes. A heavy text that would push a half over its share goes to the other
    half, and the next ones that fit fill the gap. Only the copies of a text that alone
    outweighs a shard are spread. ``slot`` numbers a shard's rows from 0 without gaps.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = saved(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"), _axis(docs["lang"]).alias("language"), _axis(docs["source"]).alias("origin"),
        ),
        "sizes",
    )
    points = saved(
        rows.groupBy(*_KEY).agg(
            (F.count("*") * F.col("size")).alias("bytes"), F.min("language").alias("language"), F.min("origin").alias("origin")
        ).withColumn("length", F.log2("size") / 64),
        "points",
    )
    target = (points.agg(F.sum("bytes")).first()[0] or 0) / shards
    is_heavy = F.col("bytes") > HEAVY_SHARE * target
    heavy = [row.asDict() | {"part": 0} for row in points.where(is_heavy).collect()]
    giants = {h["text_hash"]: h for h in heavy if h["bytes"] > target}
    part = F.when(F.col("text_hash").isin(list(giants)), F.pmod(F.xxhash64("doc_id"), F.lit(GIANT_PARTS)).cast("int")).otherwise(0)
    parts = rows.withColumn("part", part)
    if giants:
        dealt = parts.where(F.col("text_hash").isin(list(giants))).groupBy("text_hash", "part").agg(F.sum("size").alias("bytes")).collect()
        heavy = [h for h in heavy if h["text_hash"] not in giants] + [giants[row["text_hash"]] | row.asDict() for row in dealt]

    light = points.where(~is_heavy)
    shard = split_by_medians(light, heavy, shards)
    named = docs.sparkSession.createDataFrame(
        [(*(h[k] for k in _KEY), h["part"], h["node"]) for h in heavy], "text_hash long, text_crc32 long, size long, part int, shard int"
    )
    placed = light.select(*_KEY, F.lit(0).alias("part"), shard.alias("shard")).union(named)
    joined = parts.join(placed, [*_KEY, "part"]).select("doc_id", "size", "text_crc32", "shard")
    return running_numbers(saved(joined, "shards"), "shard", "doc_id", "slot")


def split_by_medians(light: DataFrame, heavy: list[dict], shards: int) -> Column:
    """The shard of each point of ``light``; each of ``heavy`` gets its own as ``node``.

    Both have ``text_hash``, ``bytes`` and the ``DIMENSIONS``.
    """
    cuts: dict[tuple[int, int], tuple[Column, int]] = {}

    def node(first: int, last: int) -> Column:
        """The first shard of the deepest known node that a point is in."""
        if (first, last) not in cuts:
            return F.lit(first)
        order, cut = cuts[first, last]
        middle = (first + last) // 2
        return F.when(order < cut, node(first, middle)).otherwise(node(middle, last))

    for point in heavy:
        point["node"] = 0
    level = [(0, shards)]
    while level := [(a, b) for a, b in level if b - a > 1]:
        held = light.withColumn("node", node(0, shards))
        orders = _orders(held, heavy, level)
        ordered = held.withColumn(
            "order", F.coalesce(*(F.when(F.col("node") == a, orders[a]) for a, _ in level))
        ).where("order IS NOT NULL").select("node", "order", "bytes")
        for (a, b), cut in zip(level, _medians(ordered, heavy, level)):
            cuts[a, b] = (orders[a], cut)
        level = [half for a, b in level for half in ((a, (a + b) // 2), ((a + b) // 2, b))]
    return node(0, shards)


def _orders(held: DataFrame, heavy: list[dict], level: list[tuple[int, int]]) -> dict[int, Column]:
    """For each node, the order of its points along its widest dimension, then by text hash; heavy ones get theirs as ``order``."""
    ends = held.groupBy("node").agg(*(f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))))
    found = {row["node"]: row for row in ends.collect()}
    orders = {}
    for a, _ in level:
        row, mine = found.get(a), [h for h in heavy if h["node"] == a]
        values = {d: [h[d] for h in mine] + ([row[f"min_{d}"], row[f"max_{d}"]] if row else []) for d in DIMENSIONS}
        widths = {d: max(v, default=0.0) - min(v, default=0.0) for d, v in values.items()}
        widest = max(widths, key=widths.get)
        low, width = min(values[widest], default=0.0), widths[widest] or 1.0
        place = F.floor((F.col(widest) - low) / width * 65535).cast("long")
        orders[a] = place * F.lit(1 << 32) + F.pmod("text_hash", F.lit(1 << 32))
        for h in mine:
            h["order"] = (int((h[widest] - low) / width * 65535) << 32) + h["text_hash"] % (1 << 32)
    return orders


def _medians(ordered: DataFrame, heavy: list[dict], level: list[tuple[int, int]]) -> list[int]:
    """For each node, the order below which its left half finds its share of the bytes.

    The cut is found from its highest bits down: each step sums the bytes by the next
    ``STEP_BITS`` bits, within the range that is still open, so the driver sees at most
    2 ** STEP_BITS sums for a node. After the first step, heavy points are shared out.
    """
    starts = dict.fromkeys((a for a, _ in level), 0)
    wanted: dict[int, float] = {}
    for shift in range(ORDER_BITS - STEP_BITS, -1, -STEP_BITS):
        open_range = F.lit(False)
        for a, start in starts.items():
            within = (F.col("order") >= start) & (F.col("order") < start + (1 << (shift + STEP_BITS)))
            open_range = open_range | ((F.col("node") == a) & within)
        sums = ordered.where(open_range).groupBy("node", F.floor(F.col("order") / (1 << shift)).alias("bin")).agg(F.sum("bytes").alias("bytes"))
        bins: dict[int, list[tuple[int, int]]] = {a: [] for a in starts}
        for a, place, weight in sums.collect():
            bins[a].append((place, weight))
        for a, b in level:
            bins[a].sort()
            if a not in wanted:
                wanted[a] = _share_heavy([h for h in heavy if h["node"] == a], bins[a], shift, a, b)
            for place, weight in bins[a]:
                starts[a] = place << shift
                if weight > wanted[a]:
                    break
                wanted[a] -= weight
            else:
                starts[a] += 1 << shift
    return [starts[a] for a, _ in level]


def _share_heavy(heavy: list[dict], bins: list[tuple[int, int]], shift: int, first: int, last: int) -> float:
    """Give each heavy point its half and return the bytes that light ones must add to the left half.

    In their order, points go left while they fit beside the light ones before them.
    """
    middle = (first + last) // 2
    whole = sum(w for _, w in bins) + sum(h["bytes"] for h in heavy)
    wanted = whole * (middle - first) / (last - first)
    before, taken, at = 0, 0.0, 0
    for point in sorted(heavy, key=lambda h: (h["order"], h["part"])):
        while at < len(bins) and bins[at][0] < point["order"] >> shift:
            before, at = before + bins[at][1], at + 1
        if before + taken + point["bytes"] <= wanted:
            taken += point["bytes"]
        else:
            point["node"] = middle
    return wanted - taken
