"""Packing tokenised documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Tokens that are packed together; a task holds no more than about this many and one document.
POOL_TOKENS = 1 << 20
#: Words that one generation of a Python worker's memory holds; it keeps the newest two.
KNOWN_WORDS = 400_000
#: Unknown words that are tokenised as one text.
LINE_WORDS = 500
#: What ends the last token of a word in the vocabulary.
_WORD_END = "</w>"
#: ASCII signs that a tokenizer splits from the letters before them; the apostrophe binds some letters.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Words(dict):
    """Ids of words in two generations; ``missing`` lists the words asked for that neither has.

    When the younger generation is full it becomes the older one, and words still in use
    move on from there, so common words stay known however many rare ones a corpus has.
    """

    def __init__(self) -> None:
        self.older: dict[str, bytes] = {}
        self.missing: list[str] = []

    def __missing__(self, word: str) -> bytes | None:
        found = self.older.get(word)
        if found is None:
            self.missing.append(word)
        else:
            self[word] = found
        return found

    def make_room(self) -> None:
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenised once.

    Right for tokenizers that lower the case, drop white space and split letters from signs.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores
        self._tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self._known = _Words()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def ids(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text with ``end`` after them."""
        known, last = self._known, array("I", [end]).tobytes()
        known.make_room()
        found, gaps = [], []
        for text in texts:
            known.missing = []
            found.append([known[word] for word in text.replace("\n", " ").split(" ")])
            gaps.append(known.missing)
        self._learn(set(chain.from_iterable(gaps)))
        for parts, missing in zip(found, gaps):
            at = -1
            for word in missing:
                at = parts.index(None, at + 1)
                parts[at] = known[word]
        return [np.frombuffer(b"".join(parts) + last, np.uint32) for parts in found]

    def _learn(self, words: set[str]) -> None:
        """Tokenise words: those of letters alone in lines, and signs at a word's end apart from it."""
        known, parts = self._known, {}
        for word in words:
            letters = word.rstrip(_SIGNS)
            if letters.isalpha():
                # A capital sigma is lowered by its place in the word, which tokenizers don't do.
                parts[word] = (letters if "\u03a3" in letters else letters.lower(), word[len(letters) :])
            else:
                parts[word] = (word, "")
        known.missing = []
        for part in set(chain.from_iterable(parts.values())):
            known[part]
        new = known.missing
        plain = [part for part in new if part.isalpha()]
        for at in range(0, len(plain), LINE_WORDS):
            self._learn_line(plain[at : at + LINE_WORDS])
        self._learn_each([part for part in new if not part.isalpha()])
        known.update({word: known[letters] + known[signs] for word, (letters, signs) in parts.items() if letters != word})

    def _learn_line(self, words: list[str]) -> None:
        """Tokenise words of letters as one text, which takes half the time, and cut its ids at word ends."""
        ids = np.array(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
        cuts = [0, *((np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize).tolist()]
        if len(cuts) != len(words) + 1:  # a letter that the tokenizer takes for a sign
            self._learn_each(words)
            return
        line = ids.tobytes()
        self._known.update({word: line[start:stop] for word, start, stop in zip(words, cuts, cuts[1:])})

    def _learn_each(self, words: list[str]) -> None:
        for word, found in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self._known[word] = array("I", found.ids).tobytes()


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that known words stay known."""
    return WordTokenizer(path)


def attention_cost(length, quadratic: float = 1 / 2048):
    """Estimated cost of a piece: linear for its tokens, quadratic for the attention within it."""
    return length + quadratic * length**2


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; pieces ``(document, start, length, sequence, offset)``.

    Full pieces are sequences of their own. The rest get as many full sequences as their
    tokens fill, and what is over a sequence for each power of two that it consists of, so
    nothing is padded. In descending order, a piece goes to the sequence with the lowest
    cost that has room; if none has, it is cut to fill the one with most room.
    """
    placed, waiting, sequences = [], [], 0
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            placed.append((document, start, capacity, sequences, 0))
            sequences += 1
        if length > whole:
            waiting.append((whole - length, document, whole))
    left = -sum(w[0] for w in waiting)
    room = [capacity] * (left // capacity) + [1 << bit for bit in reversed(range(capacity.bit_length())) if left % capacity >> bit & 1]
    room, cost = np.array(room, np.int64), np.zeros(len(room))
    used = np.zeros(len(room), np.int64)
    heapq.heapify(waiting)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        fits = room >= length
        at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
        taken = min(length, int(room[at]))
        placed.append((document, start, taken, sequences + at, int(used[at])))
        room[at] -= taken
        used[at] += taken
        cost[at] += attention_cost(taken)
        if taken < length:
            heapq.heappush(waiting, (taken - length, document, start + taken))
    return placed


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_token: int = 1) -> DataFrame:
    """``docs(doc_id, text)`` as pieces of training sequences.

    Columns: doc_id, start (its document's ids before the piece), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset. ``capacity`` is a power
    of two. Every task packs the documents that it reads, a pool of tokens at a time, so
    nothing is shuffled; a task that runs again gives the same pieces. Null and empty
    texts are the end token alone. Repeated rows are packed each; other columns are not read.
    ``tokenizer_path`` may name environment variables of the executors.
    """

    def pack_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 33
        keys, ids, tokens = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                new = tokenizer.ids([t or "" for t in part["text"]], end_token)
                keys += part["doc_id"].tolist()
                ids += new
                tokens += sum(map(len, new))
                if tokens >= POOL_TOKENS:
                    out = _pieces(keys, ids, capacity, first)
                    first = int(out["sequence_id"].max()) + 1
                    yield out
                    keys, ids, tokens = [], [], 0
        if keys:
            yield _pieces(keys, ids, capacity, first)

    return docs.select("doc_id", "text").mapInPandas(
        pack_tasks,
        "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _pieces(keys: list, ids: list[np.ndarray], capacity: int, first: int) -> pd.DataFrame:
    placed = pack([len(i) for i in ids], capacity)
    document, start, length, sequence, offset = (list(column) for column in zip(*placed))
    return pd.DataFrame({
        "doc_id": [keys[d] for d in document], "start": start, "length": length,
        "token_ids": [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(document, start, length)],
        "doc_tokens": [len(ids[d]) for d in document], "sequence_id": [first + s for s in sequence], "offset": offset,
    })
