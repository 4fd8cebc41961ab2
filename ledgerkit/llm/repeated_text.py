"""Removal of long byte strings that occur more than once in a corpus, by a bucketed suffix sort.

Sorting every suffix of a corpus would move many times its size. Two equal strings of
``length`` bytes hold the same rarest part (the ``PART``-byte string with the least hash,
their anchor), so only suffixes with equal anchors need to be compared. Neighbouring
suffixes share an anchor; they travel as one segment, first as hashes, and as text only
where neither equal nor unique segments settle the matter. Segments count as equal only if
two independent hashes agree; sorted suffixes are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import saved

#: Bytes of an anchor.
PART = 50
#: Bytes of text that are hashed at once; a longer document is taken whole.
BATCH_BYTES = 1 << 18
#: An anchor with more different segments than this is settled by longer shared parts, so that no single task gathers it.
MOST_SEGMENTS = 300
#: How many neighbouring suffixes of such an anchor are compared at once, pass by pass.
STRIPS = (48, 12, 3, 1)
#: Bytes of segments that a task sorts at once; all segments of an anchor stay together.
SORT_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = {}


def _power(base: int, count: int) -> np.ndarray:
    """At least ``count`` powers of ``base`` modulo 2**64, from the 0th."""
    if len(_powers.get(base, ())) < count:
        factors = np.full(1 << count.bit_length(), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


class HashedBytes:
    """Prefix polynomial hashes of a byte string, from which any part's hash follows at once."""

    def __init__(self, raw: bytes) -> None:
        self.raw = np.frombuffer(raw, np.uint8)
        count = len(raw) + 1
        self._sums = np.zeros(count, np.uint64)
        np.cumsum(_LETTERS[self.raw] * _power(_BASE, count)[: count - 1], out=self._sums[1:])
        self._unshift = _power(pow(_BASE, -1, 1 << 64), count)

    def part(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the parts that begin at ``start``; equal parts have equal hashes."""
        return (self._sums[start + length] - self._sums[start]) * self._unshift[start]

    def parts(self, length: int) -> np.ndarray:
        """Well-mixed hashes of all parts of this length."""
        count = len(self.raw) - length + 1
        mixed = (self._sums[length:] - self._sums[:count]) * self._unshift[:count]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, the suffixes at ``a`` and ``b`` share; found by binary search."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            longer = shared + step
            fits = longer <= most
            longer = np.where(fits, longer, shared)
            shared = np.where(fits & (self.part(a, longer) == self.part(b, longer)), longer, shared)
            step >>= 1
        return shared


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _segments(batch: pd.DataFrame, length: int) -> pd.DataFrame:
    """Segments of documents: runs of suffixes with one anchor."""
    raws = batch["raw"].tolist()
    sizes = np.fromiter(map(len, raws), np.int64, len(raws))
    joined = b"".join(raws)
    hashed = HashedBytes(joined)
    owner = np.repeat(np.arange(len(raws)), sizes)
    reach = length - PART + 1
    parts = hashed.parts(PART)
    anchors = _least_in_windows(parts, reach)
    inside = owner[: len(anchors)] == owner[length - 1 :]
    change = (anchors[1:] != anchors[:-1]) | (owner[1 : len(anchors)] != owner[: len(anchors) - 1]) | (inside[1:] != inside[:-1])
    first = np.concatenate(([0], np.flatnonzero(change) + 1))
    after = np.append(first[1:], len(anchors))
    first, after = first[inside[first]], after[inside[first]]
    # If the anchor's first place leaves the window before the run ends, it recurs, and suffixes in the run may be equal.
    place = np.concatenate([
        (parts[some[:, None] + np.arange(reach)] == anchors[some][:, None]).argmax(1) for some in np.array_split(first, len(first) // 4096 + 1)
    ])
    doc = owner[first]
    end = after + length - 1
    proof = np.fromiter((crc32(joined[a:b]) for a, b in zip(first.tolist(), end.tolist())), np.uint32, len(first))
    return pd.DataFrame({
        "anchor": anchors[first].view(np.int64), "content": hashed.part(first, end - first).view(np.int64), "proof": proof.view(np.int32),
        "key": batch["key"].to_numpy()[doc], "tag": batch["tag"].to_numpy()[doc],
        "at": (first - (np.cumsum(sizes) - sizes)[doc] << 32) + (after - first), "recurs": first + place < after - 1,
    })


def _all_segments(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            batch = batch.copy()
            batch["raw"] = [t.encode("utf-8", "surrogatepass") for t in batch.pop("text")]
            sizes = batch["raw"].map(len).to_numpy()
            batch, sizes = batch[sizes >= length], sizes[sizes >= length]
            for _, part in batch.groupby(np.cumsum(sizes) // BATCH_BYTES):
                yield _segments(part, length)

    return run


def _suffixes(texts: list[bytes], length: int):
    """All suffixes of segments: the joined texts hashed, where each text begins, and per suffix its text, place and distance to its anchor."""
    hashed = HashedBytes(b"".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    text = np.repeat(np.arange(len(texts)), counts)
    suffix = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text]
    parts = hashed.parts(PART)
    anchor = np.array([parts[b : b + size - PART + 1].min() for b, size in zip(begins, sizes)], np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(parts)]
    places = np.where(parts == anchor[owner], np.arange(len(parts)), len(parts))
    return hashed, begins, text, suffix, np.minimum.accumulate(places[::-1])[::-1][suffix] - suffix


def repeated_suffixes(texts: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of each suffix whose first ``length`` bytes also begin another suffix of its group.

    The texts of a group are segments with one anchor. Suffixes are equal only if the anchor
    lies equally far from them, so each distance is a bucket. The buckets are merge-sorted
    together, bottom up; a comparison takes a binary search over prefix hashes. Then equal
    suffixes are neighbours, and their bytes are compared to rule out collisions.
    """
    hashed, begins, text, suffix, distance = _suffixes(texts, length)
    order = np.lexsort((distance, groups[text]))
    text, suffix, distance, group = text[order], suffix[order], distance[order], groups[text][order]
    bucket = np.concatenate(([0], np.cumsum((distance[1:] != distance[:-1]) | (group[1:] != group[:-1]))))
    many = np.bincount(bucket)[bucket] > 1
    text, suffix, bucket = text[many], suffix[many], bucket[many]
    if not len(suffix):
        return text, suffix
    size = np.bincount(bucket)[bucket]
    start = np.searchsorted(bucket, bucket)
    order = np.arange(len(suffix))
    width = 1
    while (open_at := np.flatnonzero(size > width)).size:
        order[open_at] = _merged(order, open_at, start[open_at], size[open_at], width, hashed, suffix, length)
        width *= 2
    text, suffix = text[order], suffix[order]
    a, b = suffix[:-1], suffix[1:]
    equal = (bucket[1:] == bucket[:-1]) & (hashed.part(a, length) == hashed.part(b, length))
    views, found = np.lib.stride_tricks.sliding_window_view(hashed.raw, length), np.flatnonzero(equal)
    for at in range(0, len(found), 10_000):
        some = found[at : at + 10_000]
        equal[some] = (views[a[some]] == views[b[some]]).all(1)
    repeated = np.append(equal, False) | np.append(False, equal)
    return text[repeated], suffix[repeated] - begins[text[repeated]]


def _merged(order, at, start, size, width, hashed, suffix, length) -> np.ndarray:
    """The order after every pair of sorted runs of ``width`` suffixes within a bucket is merged."""
    place = at - start
    run = place // width
    other = start + np.minimum((run ^ 1) * width, size)
    end = np.minimum(other + width, start + size)
    low, high = other.copy(), end.copy()
    mine = suffix[order[at]]
    second = run % 2 == 1
    while (going := np.flatnonzero(low < high)).size:
        middle = (low[going] + high[going]) // 2
        a, b = mine[going], suffix[order[middle]]
        shared = hashed.common(a, b, length)
        same = shared == length
        shared = np.minimum(shared, length - 1)
        # Of equal suffixes, those of the first run come first.
        before = np.where(same, second[going], hashed.raw[b + shared] < hashed.raw[a + shared])
        low[going] = np.where(before, middle + 1, low[going])
        high[going] = np.where(before, high[going], middle)
    target = start + (run // 2) * 2 * width + place % width + (low - other)
    out = np.empty(len(at), order.dtype)
    out[np.searchsorted(at, target)] = order[at]
    return out


def without_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes, null as none. Every byte goes that is covered by a string of
    ``length`` bytes which also starts anywhere else in the corpus, the same document and
    overlaps included; ``kept`` holds the others, ``n_spans`` counts the runs that went.
    Rows that repeat a document are occurrences of their own, so all their long texts go.
    Documents shorter than ``length`` stay whole; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    # Keys without nulls, so that all joins below deal the documents out in one way and share one shuffle.
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"), F.crc32(text.cast("binary")).alias("tag"), text.alias("text"))
    segments = saved(
        keyed.select("key", "tag", "text").where(F.octet_length("text") >= length)
        .mapInPandas(_all_segments(length), "anchor long, content long, proof int, key long, tag long, at long, recurs boolean"),
        "segments",
    )
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("rows"), F.max("recurs").alias("any")).where("rows > 1 OR any")
    shared = saved(segments.join(anchors.select("anchor"), "anchor").withColumn("row", F.xxhash64("key", "tag", "at")), "shared")
    contents = shared.groupBy("anchor", "content", "proof").agg(F.count("*").alias("copies"), F.min("row").alias("one"))
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"))
    # Segments that occur twice are repeated throughout; one of them still stands for all beside other segments.
    known = saved(shared.join(contents, ["anchor", "content", "proof"]).join(kinds, "anchor").drop("content", "proof"), "known")
    whole = known.where("copies > 1").select("key", "tag", "at")
    open_ones = known.where("row = one AND (kinds > 1 OR (copies = 1 AND recurs))")

    def texts_of(segments: DataFrame) -> DataFrame:
        wanted = segments.groupBy("key", "tag").agg(F.flatten(F.collect_list(F.array("at", "anchor"))).alias("wanted"))
        # Repeated rows give a segment more than once; all their segments are repeated anyway.
        found = keyed.join(wanted, ["key", "tag"]).select("key", "tag", "text", "wanted")
        return found.mapInPandas(
            _cut_out(length), "anchor long, key long, tag long, at long, raw binary"
        )

    sorted_ones = (
        texts_of(open_ones.where(F.col("kinds") <= MOST_SEGMENTS))
        .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sorted(length), "key long, tag long, at long")
    )
    split_ones = _repeated_strips(texts_of(open_ones.where(F.col("kinds") > MOST_SEGMENTS)), length)

    spans = whole.union(sorted_ones).union(split_ones).groupBy("key", "tag").agg(F.collect_list("at").alias("spans"))
    return keyed.join(spans, ["key", "tag"], "left").select("doc_id", "text", "spans").mapInPandas(
        _removed(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _small(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """Batches of fewer rows, as each row's text is copied."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def _cut_out(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            rows = []
            for key, tag, text, wanted in zip(batch["key"], batch["tag"], batch["text"], batch["wanted"]):
                raw = text.encode("utf-8", "surrogatepass")
                for at, anchor in np.asarray(wanted).reshape(-1, 2).tolist():
                    start = at >> 32
                    rows.append((anchor, key, tag, at, raw[start : start + (at & 0xFFFFFFFF) + length - 1]))
            yield pd.DataFrame(rows, columns=["anchor", "key", "tag", "at", "raw"])

    return run


def _sorted(length: int):
    """Sort the suffixes of whole anchors, a bounded number of bytes at a time."""

    def flush(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        text, place = repeated_suffixes(rows["raw"].tolist(), rows["anchor"].to_numpy(), length)
        return _runs(rows["key"].to_numpy(), rows["tag"].to_numpy(), rows["at"].to_numpy() >> 32, text, place)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            if batch.empty:
                continue
            anchor = batch["anchor"].to_numpy()
            cuts = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
            total = np.append(0, np.cumsum(batch["raw"].map(len).to_numpy()))
            begin = 0
            for cut in cuts:
                goes_on = cut == 0 and held and held[-1]["anchor"].iat[-1] == anchor[0]
                if not goes_on and size + total[cut] - total[begin] >= SORT_BYTES:
                    yield flush([*held, batch.iloc[begin:cut]])
                    held, size, begin = [], 0, cut
            held.append(batch.iloc[begin:])
            size += total[-1] - total[begin]
        if held:
            yield flush(held)

    return run


def _runs(key: np.ndarray, tag: np.ndarray, begin: np.ndarray, text: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Neighbouring suffixes of a text as one span each: start << 32 + suffixes."""
    order = np.lexsort((place, text))
    text, place = text[order], place[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)))[: len(text)]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(text)))
    return pd.DataFrame({"key": key[text[first]], "tag": tag[text[first]], "at": (begin[text[first]] + place[first] << 32) + many})


def _repeated_strips(segments: DataFrame, length: int) -> DataFrame:
    """Repeated suffixes ``(key, tag, at)`` of segments whose anchors are too frequent for one task.

    A strip is a run of suffixes whose distances to the anchor lie in one range. In a run of
    one character the anchor begins at every place; there the last of these places counts. Equal
    strips are repeated throughout, and one of them stands for all from then on. A strip whose
    core, the part that all its suffixes hold, occurs nowhere else holds no repeated suffix.
    Only the others are cut into narrower strips, down to single suffixes. Strips that are
    equal within a batch, as in periodic text, are settled before the shuffle.
    """
    found = None
    for width in STRIPS:
        cut = saved(
            segments.mapInPandas(_strips(width, length), "first long, second long, key long, tag long, at long, raw binary")
            .withColumn("content", F.xxhash64("raw")).withColumn("proof", F.hash("raw")).withColumn("row", F.xxhash64("key", "tag", "at")),
            "strips",
        )
        strips = cut.where("raw IS NOT NULL")
        contents = strips.groupBy("first", "second", "content", "proof").agg(F.count("*").alias("copies"), F.min("row").alias("one"))
        kinds = contents.groupBy("first", "second").agg(F.count("*").alias("kinds"))
        shared = contents.join(kinds, ["first", "second"]).where("copies > 1 OR kinds > 1")
        known = saved(strips.join(shared, ["first", "second", "content", "proof"]), "known_strips")
        repeated = known.where("copies > 1").select("key", "tag", "at").union(cut.where("raw IS NULL").select("key", "tag", "at"))
        found = found.union(repeated) if found else repeated
        segments = known.where("kinds > 1 AND row = one").select("key", "tag", "at", "raw")
    return found


def _strips(width: int, length: int):
    """Cut segments into strips of at most ``width`` suffixes, with two independent hashes of each strip's core.

    Of strips that are equal within a batch, one is returned, and all of them as spans without ``raw``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches, 500):
            raws = batch["raw"].tolist()
            hashed, begins, text, suffix, distance = _suffixes(raws, length)
            turned, size = HashedBytes(b"".join(raws)[::-1]), len(hashed.raw)
            parts = hashed.parts(PART)
            ends = np.where(np.append(parts[1:] != parts[:-1], True), np.arange(len(parts)), len(parts))
            last = np.minimum.accumulate(ends[::-1])[::-1][suffix + distance]
            distance = np.minimum(last - suffix, length - PART)
            strip = distance // width
            # Where the distance does not fall, the suffixes lie in a long run of one character, each a strip of its own.
            new = (text[1:] != text[:-1]) | (strip[1:] != strip[:-1]) | (distance[1:] >= distance[:-1])
            first = np.append(0, np.flatnonzero(new) + 1)
            count = np.diff(np.append(first, len(suffix)))
            starts, span = suffix[first], count + length - 1
            equal = pd.DataFrame({"a": hashed.part(starts, span), "b": turned.part(size - starts - span, span)})
            again = np.repeat(equal.duplicated(keep=False).to_numpy(), count)
            settled = _runs(
                batch["key"].to_numpy(), batch["tag"].to_numpy(), batch["at"].to_numpy() >> 32,
                text[again], suffix[again] - begins[text[again]],
            )
            yield settled.assign(first=0, second=0, raw=None)
            fresh = ~equal.duplicated().to_numpy()
            kept, count = first[fresh], count[fresh]
            core = suffix[kept] + distance[kept] - strip[kept] * width
            core_size = length + 1 - width
            whole = hashed.raw.tobytes()
            for at in range(0, len(kept), 10_000):
                some = slice(at, at + 10_000)
                begin, many, owner = suffix[kept[some]], count[some], text[kept[some]]
                yield pd.DataFrame({
                    "first": hashed.part(core[some], core_size).view(np.int64),
                    "second": turned.part(size - core[some] - core_size, core_size).view(np.int64),
                    "key": batch["key"].to_numpy()[owner], "tag": batch["tag"].to_numpy()[owner],
                    "at": ((batch["at"].to_numpy() >> 32)[owner] + begin - begins[owner] << 32) + many,
                    "raw": [whole[b : b + n + length - 1] for b, n in zip(begin.tolist(), many.tolist())],
                })

    return run


def _removed(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = text.encode("utf-8", "surrogatepass")
                if spans is None:
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                spans = np.asarray(spans)
                start = spans >> 32
                depth = np.zeros(len(raw) + 1, np.int32)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + (spans & 0xFFFFFFFF) + length - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run
