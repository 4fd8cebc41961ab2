"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from ledgerkit.llm.common import labelled_sample

_WORD = re.compile(r"[^\W\d_]{2,}")
#: Terms are hashed to this many slots before the informative ones are chosen.
HASH_SLOTS = 1 << 20
#: A word counts as itself and as its beginnings of these lengths, which inflected forms share.
STEMS = (4, 5)
#: Labelled documents that a fit reads at most; the model needs a sample, not the corpus.
TRAINING_ROWS = 8_000


def _terms(word: str) -> list[int]:
    """The hash slots of a lower-case word and of its beginnings."""
    parts = [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]
    return [xxhash.xxh64_intdigest(p.encode("utf-8", "surrogatepass")) % HASH_SLOTS for p in parts]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct hash slots of all words in a text; none for null and empty texts."""
    slots: set[int] = set()
    for word in set(_WORD.findall(text.lower())) if text else ():
        slots.update(_terms(word))
    return np.fromiter(slots, np.int32, len(slots))


@dataclass
class FactorizationMachine:
    """A linear weight for each chosen term and, by factor vectors, one for each pair of terms."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, terms: list[np.ndarray], labels: np.ndarray, features: int = 1024, rank: int = 8,
        epochs: int = 30, rate: float = 0.02, decay: float = 1e-4, seed: int = 7,
    ) -> FactorizationMachine:
        """Learn from the distinct hash slots of each text and its 0/1 labels.

        The terms whose frequency differs most between the labels (chi-square) become
        features; without labelled rows the model scores everything 0.
        """
        labels = np.asarray(labels, np.float64)
        if not len(labels) or labels.min() == labels.max():
            rate_of_ones = labels.mean() if len(labels) else 0.0
            return cls(np.zeros(0, np.int32), 20.0 if rate_of_ones else -20.0, np.zeros(0), np.zeros((0, rank)))
        # Text by text, as the terms of all would take much memory at once.
        found, toxic = np.zeros(HASH_SLOTS, np.float32), np.zeros(HASH_SLOTS, np.float32)
        for held, label in zip(terms, labels):
            found[held] += 1
            toxic[held] += label
        share = labels.mean()
        surprise = (toxic - share * found) ** 2 / (share * (1 - share) * found + 5)
        slots = np.sort(np.argsort(-surprise, kind="stable")[:features]).astype(np.int32)
        place = np.full(HASH_SLOTS, -1, np.int32)
        place[slots] = np.arange(len(slots))
        x = np.zeros((len(terms), len(slots)), np.float32)
        for row, held in enumerate(terms):
            at = place[held]
            x[row, at[at >= 0]] = 1

        random = np.random.default_rng(seed)
        params = {
            "bias": np.full(1, np.log(share / (1 - share)), np.float32),
            "weights": np.zeros(len(slots), np.float32),
            "factors": random.normal(0, 0.02, (len(slots), rank)).astype(np.float32),
        }
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in params.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for at in range(0, len(x), 256):
                batch, want = x[order[at : at + 256]], labels[order[at : at + 256]].astype(np.float32)
                summed = batch @ params["factors"]
                score = params["bias"] + batch @ params["weights"] + _pairs(summed, batch @ params["factors"] ** 2)
                error = (_sigmoid(score) - want) / len(want)
                pull = batch.T @ error
                slopes = {
                    "bias": error.sum(keepdims=True),
                    "weights": pull + decay * params["weights"],
                    "factors": batch.T @ (error[:, None] * summed) - pull[:, None] * params["factors"]
                    + decay * params["factors"],
                }
                step += 1
                for k, slope in slopes.items():
                    first, second = moments[k]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    params[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return cls(slots, float(params["bias"][0]), params["weights"].astype(np.float64), params["factors"].astype(np.float64))

    def score(self, features: np.ndarray) -> float:
        """The probability of label 1 for a text with these features (places in ``slots``)."""
        own = self.factors[features]
        raw = self.bias + self.weights[features].sum() + _pairs(own.sum(0), (own**2).sum(0))
        return float(_sigmoid(raw))


def _pairs(summed: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return 0.5 * (summed**2 - squares).sum(-1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` rows of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` covers.

    Only the labelled texts' hashed terms reach the driver.
    """

    @pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([text_terms(t) for t in texts])

    sample = labelled_sample(docs, labels, "toxic", rows)
    # In a fixed order, so that repeated fits agree.
    got = sample.select("doc_id", terms("text").alias("terms"), "label").toPandas().sort_values("doc_id", kind="stable")
    return FactorizationMachine.fit([np.asarray(t, np.int32) for t in got["terms"]], got["label"].to_numpy())


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """The probability that a text is toxic, over all its words; null and empty texts get the model's bias."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        place = {int(slot): i for i, slot in enumerate(model.slots)}
        known: dict[str, tuple[int, ...]] = {}
        scores = []
        for text in texts:
            features: set[int] = set()
            for word in set(_WORD.findall(text.lower())) if text else ():
                found = known.get(word)
                if found is None:
                    if len(known) >= 200_000:
                        known.clear()
                    found = known[word] = tuple(place[s] for s in _terms(word) if s in place)
                features.update(found)
            scores.append(model.score(np.fromiter(sorted(features), np.int64, len(features))))
        return pd.Series(scores, dtype="float64")

    return score(text)
