"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import labelled_sample

#: Labelled documents that a fit reads at most; the model needs a sample, not the corpus.
TRAINING_ROWS = 16_000
FEATURES = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "commonest_line", "words_a_line",
    "capitals", "digits", "exclamations", "bars", "sentence_signs", "other_signs", "beyond_ascii",
)


def _byte_groups() -> np.ndarray:
    """For each byte value, which of the counted groups it belongs to."""
    groups = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "|", ".,;:?'\"()-", "#$%&*+/<=>@[\\]^_`{}~")
    table = np.zeros((256, len(groups) + 1))
    for i, group in enumerate(groups):
        table[list(group.encode()), i] = 1
    table[128:, -1] = 1
    return table


_BYTE_GROUPS = _byte_groups()


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` over a whole text; null counts as empty, whose shares are all 0."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _BYTE_GROUPS / len(raw)
    count = len(words)
    return [
        np.log(count), len(raw) / count, len(set(words)) / count, sum(map(eq, words, words[1:])) / count,
        1 - len(set(lines)) / len(lines), count / len(lines), *shares,
    ]


@dataclass
class AdditiveModel:
    """A lookup table for each feature and for each chosen pair of features; their sum is the log-odds."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.2, pairs: int = 8
    ) -> AdditiveModel:
        """Boost shallow trees on one feature after another, then on the pairs that explain most of the rest.

        Each tree is added to its feature's table. Without labels of both kinds, the
        model gives their share.
        """
        labels = np.asarray(labels, np.float64)
        count = features.shape[1]
        share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
        edges = [
            np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T
        ]
        model = cls(edges, float(np.log(share / (1 - share))), [np.zeros(bins) for _ in range(count)], [], [])
        if not len(labels) or labels.min() == labels.max():
            return model
        cells = model._cells(features)
        raw = np.full(len(labels), model.bias)
        for _ in range(rounds):
            for feature in range(count):
                slope, weight = _slopes(raw, labels)
                step = rate * _tree(*(np.bincount(cells[:, feature], v, bins) for v in (slope, weight)))
                model.tables[feature] += step
                raw += step[cells[:, feature]]
        slope, weight = _slopes(raw, labels)
        gains = {}
        for i, j in combinations(range(count), 2):
            s, w = (_grid(cells, i, j, v, bins) for v in (slope, weight))
            gains[i, j] = (_pair_tree(s, w) * s).sum()
        model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
        model.pair_tables = [np.zeros((bins, bins)) for _ in model.pairs]
        for _ in range(rounds // 3):
            for table, (i, j) in zip(model.pair_tables, model.pairs):
                slope, weight = _slopes(raw, labels)
                step = rate * _pair_tree(*(_grid(cells, i, j, v, bins) for v in (slope, weight)))
                table += step
                raw += step[cells[:, i], cells[:, j]]
        return model

    def _cells(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        cells = self._cells(features)
        raw = self.bias + sum(table[cells[:, i]] for i, table in enumerate(self.tables))
        for table, (i, j) in zip(self.pair_tables, self.pairs):
            raw = raw + table[cells[:, i], cells[:, j]]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _slopes(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chance = 1 / (1 + np.exp(-raw))
    return labels - chance, chance * (1 - chance)


def _grid(cells: np.ndarray, i: int, j: int, values: np.ndarray, bins: int) -> np.ndarray:
    return np.bincount(cells[:, i] * bins + cells[:, j], values, bins * bins).reshape(bins, bins)


def _cut(slope: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> tuple[int, float]:
    """Where two leaves fit best, and how much better than one they are."""
    s, w = np.cumsum(slope), np.cumsum(weight)
    gain = s**2 / (w + calm) + (s[-1] - s) ** 2 / (w[-1] - w + calm) - s[-1] ** 2 / (w[-1] + calm)
    at = int(gain[:-1].argmax()) if len(gain) > 1 else 0
    return at + 1, float(gain[at])


def _leaf(slope: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> float:
    return slope.sum() / (weight.sum() + calm)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree of up to three leaves, for each bin."""
    first, _ = _cut(slope, weight)
    sides = [(0, first), (first, len(slope))]
    cuts = [(_cut(slope[a:b], weight[a:b]), a, b) for a, b in sides if b - a > 1]
    bounds = {0, first, len(slope)}
    if cuts:
        (at, _), a, _ = max(cuts, key=lambda c: c[0][1])
        bounds.add(a + at)
    bounds = sorted(bounds)
    out = np.zeros(len(slope))
    for a, b in zip(bounds, bounds[1:]):
        out[a:b] = _leaf(slope[a:b], weight[a:b])
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree that cuts one feature, then the other on each side, for each cell."""
    best = None
    for s, w, turned in ((slope, weight, False), (slope.T, weight.T, True)):
        out, gain = np.zeros(s.shape), 0.0
        first, _ = _cut(s.sum(1), w.sum(1))
        for side in (slice(0, first), slice(first, None)):
            second, _ = _cut(s[side].sum(0), w[side].sum(0))
            for part in (slice(0, second), slice(second, None)):
                out[side, part] = _leaf(s[side, part], w[side, part])
                gain += out[side, part][:1, :1].sum() * s[side, part].sum()
        if best is None or gain > best[0]:
            best = gain, out.T if turned else out
    return best[1]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` rows of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` covers.

    Only the labelled texts' features reach the driver.
    """

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    sample = labelled_sample(docs, labels, "quality", rows)
    # In a fixed order, so that repeated fits agree.
    got = sample.select("doc_id", features("text").alias("features"), "label").toPandas().sort_values("doc_id", kind="stable")
    found = np.array(got["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(found, got["label"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality, from the whole text; null counts as empty."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([text_features(t) for t in texts], np.float64).reshape(-1, len(FEATURES))
        return pd.Series(model.score(found), dtype="float64")

    return score(text)
