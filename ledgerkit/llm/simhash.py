"""Near-duplicate documents by 64-bit SimHash fingerprints compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import saved
from ledgerkit.llm.components import connected_components, merge_labels

#: A fingerprint is cut into this many blocks of eight bits.
BLOCKS = 8
#: For each byte value, its eight bits, least significant first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_SLOTS = 256 * np.arange(8)


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    Words are split at ASCII white space, A-Z lower-cased; every shingle (the whole
    sequence, if it is shorter) votes with its XXH64. A bit is set if over half the
    hashes have it. Null, empty and blank texts give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - span] + 1)).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[span - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(starts))
    slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOTS
    votes = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``text_fingerprint`` of a text column."""

    @pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return of_texts(text)


def near_duplicate_classes(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(fingerprint, root)`` for every fingerprint linked to another, at most ``max_bits`` bits apart.

    ``prints`` has a long column ``fingerprint``; equal ones count once. Two fingerprints
    within the distance agree in all blocks but ``max_bits``, so they meet under one of
    the masks that blank that many blocks. A mask leaves 8 * max_bits bits open, so no
    bucket holds more than 2 ** (8 * max_bits) distinct fingerprints, whatever the corpus
    holds; buckets return links that span them, never all pairs.
    """
    full = (1 << 64) - 1
    masks = [
        full - sum(0xFF << (8 * block) for block in free) for free in combinations(range(BLOCKS), max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = (
        prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
        .select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits"))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("shared"), "fingerprint")
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared", "fingerprint")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            a, b = _links_in_buckets(rows, max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    edges = buckets.mapInPandas(links, "a long, b long")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows again, cut only between buckets."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        mask, shared = batch["mask"].to_numpy(), batch["shared"].to_numpy()
        cut = int(((mask != mask[-1]) | (shared != shared[-1])).sum())
        ended = held and (held[-1]["mask"].iat[-1], held[-1]["shared"].iat[-1]) != (mask[-1], shared[-1])
        if cut or ended:
            yield pd.concat([*held, batch.iloc[:cut]])
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held)


def _links_in_buckets(rows: pd.DataFrame, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the distance, in each bucket of sorted rows."""
    mask, shared = rows["mask"].to_numpy(), rows["shared"].to_numpy()
    new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])))
    size = np.diff(np.append(np.flatnonzero(new), len(rows)))
    alone = np.repeat(size == 1, size)
    prints = rows["fingerprint"].to_numpy()[~alone]
    size = size[size > 1]
    left = np.repeat(np.cumsum(size), size) - np.arange(len(prints)) - 1
    labels = np.arange(len(prints))
    for offset in range(1, int(size.max(initial=1))):
        first = np.flatnonzero(left >= offset)
        near = first[within_distance(prints[first], prints[first + offset], max_bits)]
        merge_labels(labels, near, near + offset)
    moved = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[labels[moved]], prints[moved]


def within_distance(a: np.ndarray, b: np.ndarray, max_bits: int, lanes: int = 1 << 15) -> np.ndarray:
    """Which pairs a[i], b[i] of 64-bit integers differ in at most ``max_bits`` bits.

    The differences are stored as bit planes: one bit for each pair, 64 planes. Adding
    a plane to all counters is a carry-save step on whole words. Counters saturate above
    the distance; a block of ``lanes`` pairs is left as soon as all of them have.
    """
    out = np.zeros(len(a), bool)
    digits = max_bits.bit_length() + 1
    for at in range(0, len(a), lanes):
        differ = (a[at : at + lanes] ^ b[at : at + lanes]).view(np.uint8).reshape(-1, 8)
        counters = np.zeros((digits, (len(differ) + 7) // 8), np.uint8)
        over = np.packbits(np.zeros(len(differ), bool))
        for byte in range(8):
            if not differ[:, byte].any():
                continue
            planes = np.packbits(_BYTE_BITS[differ[:, byte]], axis=0)
            for plane in planes.T:
                carry = plane
                for digit in range(digits):
                    counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
                over |= carry | _above(counters, max_bits)
            if np.unpackbits(over, count=len(differ)).all():
                break
        out[at : at + lanes] = ~np.unpackbits(over, count=len(differ)).astype(bool)
    return out


def _above(counters: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose counter is above ``limit``, compared digit by digit from the highest."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], 0xFF)
    for digit in reversed(range(len(counters))):
        if limit >> digit & 1:
            equal &= counters[digit]
        else:
            above |= equal & counters[digit]
            equal &= ~counters[digit]
    return above


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the least doc_id that links lead to, the row's own included.
    Null and empty texts share fingerprint 0 and link like any other. Repeated rows
    stay repeated; other columns are not read; an empty table gives no rows.
    """
    prints = saved(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fingerprint")), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    classes = near_duplicate_classes(prints, max_bits)
    rooted = saved(
        least.join(classes, "fingerprint", "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"),
        "rooted",
    )
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    It is the one with the least doc_id, nulls last, then with the least hash of its text, so
    rows without a doc_id and different texts that share one are told apart.
    """
    text_hash = F.xxhash64("text")
    prints = saved(
        docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(docs["text"], shingle_words).alias("fingerprint")), "fingerprints"
    )
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    least = prints.groupBy("fingerprint").agg(F.min(row).alias("least"))
    kept = (
        least.join(near_duplicate_classes(prints, max_bits), "fingerprint", "left")
        .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("least").alias("least"))
        .select(F.col("least.doc_id").alias("_kept"), F.col("least.text_hash").alias("_text_hash"))
    )
    # Rows that repeat both the doc_id and the text are all found; one of them stays.
    numbered = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]) & (text_hash == kept["_text_hash"])).selectExpr(
        "*", "row_number() OVER (PARTITION BY _kept, _text_hash ORDER BY _kept) AS _copy"
    )
    return numbered.where("_copy = 1").select(*(numbered[f"`{c}`"] for c in docs.columns))
