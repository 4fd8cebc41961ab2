"""Finding and repairing faults in the structure of conversations, by the cheapest edits."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import saved

#: What counts as white space at the end of a turn: space, and tab to carriage return.
_SPACES = " \t\n\x0b\x0c\r"
#: Rows whose codes are joined before a conversation's codes meet, and rows that are searched at once.
RUN, BLOCK = 1024, 256
#: What a repaired conversation can end after: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A conversation may end after nothing at all or after an assistant's turn.
_ENDS = (START, ASSISTANT)
#: Costs of deleting, inserting and giving a turn another role, and of each truncated turn that stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``place``, which rises along each conversation.

    Rows are in order of turn (nulls first), then role and text, so that repeated rows lie
    side by side. They are sorted by ranges, so a long conversation is spread over tasks.
    Null roles and texts become empty.
    """
    plain = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = plain.orderBy("conv_id", "turn", "role", "text")
    return saved(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def audited(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_turns``: its faults and the cheapest edits that repair it.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate (role and text seen before) and truncated (no full stop, question or
    exclamation mark at the end) turns, of which each turn counts for the first that fits;
    illegal (neighbours that should not follow each other), cost, and audit.

    A repaired conversation is empty, or a system turn if any and then pairs of user and
    assistant. ``audit`` has a letter for each edit: K keeps a turn, R gives it the role that
    is due, D deletes it, as blank and duplicate turns must be, I inserts an empty one. Of
    equally cheap audits it is the first in the alphabet.

    Each turn is reduced to a code of two letters before the turns of a conversation meet,
    so what one task holds of a conversation is as long as its audit.
    """
    end = F.trim(F.col("text"), F.lit(_SPACES))
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    marked = ordered.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(end == "", "b").when(F.col("first").isNull(), "d").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise(".")
    )
    codes = marked.select(
        "conv_id", "place", F.floor(F.col("place") / RUN).alias("run"),
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("codes"),
    )
    runs = codes.groupBy("conv_id", "run").agg(_joined("place").alias("codes"))
    whole = runs.groupBy("conv_id").agg(_joined("run").alias("codes"))
    turn = F.col("turn")
    gaps = ordered.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps")
    )
    audit = pandas_udf(_audit, ", ".join(f"{name} long" for name in _COUNTS) + ", audit string")
    found = whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", "gaps", audit("codes").alias("_a"))
    return found.select("conv_id", "gaps", "_a.*")


def _joined(order: str) -> Column:
    """The group's ``codes`` as one text, in the order of column ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "codes"))), lambda x: x["codes"]), "")


def _audit(column: pd.Series) -> pd.DataFrame:
    """Counts of faults, cost and audit for the codes of each conversation."""
    rows = []
    for codes in column:
        roles, faults = codes[::2], codes[1::2]
        legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
        cost, audit = cheapest_edits(codes)
        rows.append((*(faults.count(f) for f in "bdt"), max(len(roles) - 1, 0) - legal, cost, audit))
    return pd.DataFrame(rows, columns=[*_COUNTS, "audit"])


def _due(state: int) -> int:
    """The turn that an insertion or a new role gives after ``state``."""
    return ASSISTANT if state == USER else USER


@cache
def _row_edits(code: str) -> list[tuple[str, int, int, int]]:
    """Every way past a turn with this code: letter, state before, state after, cost."""
    role, fault = code
    edits = [("D", state, state, DELETE) for state in range(4)]
    if fault in "bd":
        return edits
    left = TRUNCATED if fault == "t" else 0
    follows = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
    edits += [("K", before, after, left) for before, after in follows.get(role, {}).items()]
    return edits + [("R", state, _due(state), REROLE + left) for state in range(4)]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given the two-letter codes of its turns.

    A long conversation is searched in blocks, from each state to each, and the results
    are joined in order.
    """
    blocks = [codes[at : at + 2 * BLOCK] for at in range(0, len(codes), 2 * BLOCK)] or [""]
    best = {START: (0, "")}
    for block in blocks[:-1]:
        ends: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in best.items():
            for end in range(4):
                found = _search(block, state, (end,))
                if found:
                    new = (cost + found[0], audit + found[1])
                    ends[end] = min(ends.get(end, new), new)
        best = ends
    last = ((start, _search(blocks[-1], state, _ENDS)) for state, start in best.items())
    return min((start[0] + found[0], start[1] + found[1]) for start, found in last if found)


@lru_cache(100_000)
def _search(codes: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The cheapest edits from ``start`` before the first turn to one of ``ends`` after the last.

    Dijkstra's search from both sides over nodes (turns passed, state). Each side settles
    nodes by cost and then by turns passed, and keeps the first audit of equally cheap
    ones. They stop when no path across can be as cheap as the best any more, so all equally
    cheap crossings are known; the first audit among these is the result.
    """
    rows = [codes[at : at + 2] for at in range(0, len(codes), 2)]

    def edits(side: int, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits that lead on from a node, forwards (side 0) or backwards: letter, turns passed, state, cost."""
        row, on = (at, at + 1) if side == 0 else (at - 1, at - 1)
        if 0 <= row < len(rows):
            for letter, *states, cost in _row_edits(rows[row]):
                if states[side] == state:
                    yield letter, on, states[1 - side], cost
        for before in range(4):
            if (before, _due(before))[side] == state:
                yield "I", at, (before, _due(before))[1 - side], INSERT

    labels = [{(0, start): (0, "")}, {(len(rows), end): (0, "") for end in ends}]
    heaps = [[(0, 0, start)], [(0, 0, end) for end in ends]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    least = 0 if not rows and start in ends else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        _, passed, state = heapq.heappop(heaps[side])
        node = (passed if side == 0 else len(rows) - passed, state)
        if node in settled[side]:
            continue
        cost, audit = settled[side][node] = labels[side][node]
        for letter, *onward, more in edits(side, *node):
            on, new = tuple(onward), (cost + more, audit + letter if side == 0 else letter + audit)
            if on in settled[side]:
                continue
            if on not in labels[side] or new < labels[side][on]:
                labels[side][on] = new
                heapq.heappush(heaps[side], (new[0], on[0] if side == 0 else len(rows) - on[0], on[1]))
            if on in labels[1 - side]:
                least = min(least, new[0] + labels[1 - side][on][0])
    # A label that isn't settled is a way too, though perhaps not the best one.
    forward, backward = settled[0], labels[1]
    crossings = [(cost + backward[node][0], audit + backward[node][1]) for node, (cost, audit) in forward.items() if node in backward]
    for node, (cost, audit) in forward.items():
        for letter, *onward, more in edits(0, *node):
            if tuple(onward) in backward:
                rest = backward[tuple(onward)]
                crossings.append((cost + more + rest[0], audit + letter + rest[1]))
    return min(crossings, default=None)


def repaired(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations ``(conv_id, position, role, text)``: ``ordered_turns`` after the edits of ``audited``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, position, out = None, 0, []
        for conversation, role, text in _edited(batches):
            position = position + 1 if conversation is key else 0
            key = conversation
            if role is not None:
                out.append((key[0], position - 1, role, text))
            if len(out) == 1000:
                yield pd.DataFrame(out)
                out = []
        if out:
            yield pd.DataFrame(out)

    return _with_audits(ordered, audits, rows, "conv_id string, position long, role string, text string")


def repaired_digests(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: a digest of each repaired conversation as lines of ``role:text``."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest, lines, out = None, None, 0, []
        for conversation, role, text in _edited(batches):
            if conversation is not key:
                if key:
                    out.append((key[0], digest.hexdigest()))
                if len(out) == 1000:
                    yield pd.DataFrame(out)
                    out = []
                key, digest, lines = conversation, sha256(), 0
            if role is not None:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if key:
            out.append((key[0], digest.hexdigest()))
            yield pd.DataFrame(out)

    return _with_audits(ordered, audits, digests, "conv_id string, repaired_sha256 string")


def _with_audits(ordered: DataFrame, audits: DataFrame, use, schema: str) -> DataFrame:
    """``use`` applied to conversations that lie whole and in order in a task, each after a row with its audit.

    The rows pass by one after another, so no task holds a conversation's texts at once.
    """
    key = F.col("conv_id").cast("string").alias("conv_id")
    texts = ordered.select(key, "place", "role", "text")
    steps = audits.select(key, F.lit(-1).cast("long").alias("place"), F.col("audit").alias("role"), F.lit("").alias("text"))
    together = texts.union(steps).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return together.mapInPandas(use, schema).withColumn("conv_id", F.col("conv_id").cast(ordered.schema["conv_id"].dataType))


def _edited(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple, str | None, str | None]]:
    """``(conversation, role, text)`` of every repaired turn, after one without role and text for each conversation."""
    key, steps, at, last = None, "", 0, ""

    def inserted() -> Iterator[tuple[tuple, str, str]]:
        nonlocal at, last
        while at < len(steps) and steps[at] == "I":
            at, last = at + 1, "assistant" if last[:1] == "u" else "user"
            yield key, last, ""

    for batch in batches:
        for conversation, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
            if place < 0:
                yield from inserted()
                key, steps, at, last = (conversation,), role, 0, ""
                yield key, None, None
                continue
            yield from inserted()
            step, at = steps[at], at + 1
            if step != "D":
                last = role if step == "K" else "assistant" if last[:1] == "u" else "user"
                yield key, last, text
    yield from inserted()
