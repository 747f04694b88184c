"""Toxicity scores of whole texts, learnt from labelled documents and read through disguises."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.deobfuscation import Restorer, short_neighbours, trigram_counts
from tillflow.operators.joins import materialized

#: Labelled documents that the model is fitted on: a fixed, hash-ordered sample of at most this many.
SAMPLE_ROWS = 20_000
#: Word beginnings considered, and those that get a weight.
CANDIDATES, FEATURES = 20_000, 500
#: A feature is a whole word or its first letters, this many.
STEMS = (3, 4, 5, 6)
#: Words whose restored form and features a task remembers.
REMEMBERED = 300_000


_NOTHING: frozenset = frozenset()
#: Texts whose features are passed on together while the model is fitted.
TEXTS_AT_ONCE = 100


class ToxicityModel(NamedTuple):
    """Letter statistics of the corpus and a logistic regression on the features a text holds."""

    letters: np.ndarray
    weights: dict[str, float]
    bias: float


def word_features(words: str) -> set[str]:
    """The beginnings of each word, and the whole word with a space after it."""
    return {form for w in words.split() for form in (f"{w} ", *(w[:n] for n in STEMS if len(w) >= n))}


def readings(restorer: Restorer, written: str) -> str:
    """The words that a written word is read as: one of letters also as it stands, since its doubled letters may be meant."""
    word = restorer.word(written)
    return f"{written} {word}" if word != written and written.isalpha() else word


class FeatureReader:
    """Which of the given features each text holds, once its words are restored."""

    def __init__(self, letters: np.ndarray, features) -> None:
        self._restorer = Restorer(letters)
        self._features = frozenset(features)
        self._starts = frozenset(f[: STEMS[0]] for f in self._features)
        self._known: dict[str, frozenset] = {}

    def read(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        words = text.split()
        found: set[str] = set()
        for written in set(words):
            held = self._known.get(written)
            if held is None:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                held = self._known[written] = self._features & word_features(readings(self._restorer, written)) or _NOTHING
            if held:
                found |= held
        parted = [self._restorer.one_word(a, b) for a, b in short_neighbours(words) if (a + b)[: STEMS[0]] in self._starts]
        for word in chain(parted, self._restorer.spaced_words(text)):
            found |= self._features & word_features(word)
        return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """The model of `label` (0 or 1) in `labels`, joined to `documents` by `key`.

    Letter statistics cover all documents. The regression is fitted on at most `SAMPLE_ROWS`
    labelled ones, chosen by a hash of the key. Without labels every text scores 0.
    """
    letters = trigram_counts(documents, text)
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(key)
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64(key), key)
        .limit(SAMPLE_ROWS)
    )
    rows = documents.select(key, text).where(F.col(text).isNotNull())
    sample = materialized(rows.join(F.broadcast(chosen), key).select(text, F.col("_label").cast("int").alias("label")))
    restored = Restorer(letters)

    def held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            held = []
            for value in part.column(0).to_pylist():
                low = value.lower()
                written = low.split()
                words = {readings(restored, w) for w in set(written)} | set(restored.spaced_words(low))
                words.update(restored.one_word(*pair) for pair in short_neighbours(written))
                held.append(list(set().union(*map(word_features, words))))
            yield pa.record_batch([pa.array(held, pa.list_(pa.string()))], ["features"])

    toxic = sample.where("label = 1").select(text).mapInArrow(held_words, "features array<string>")
    candidates = toxic.select(F.explode("features").alias("feature")).groupBy("feature").count().where("count > 2")
    candidates = [r["feature"] for r in candidates.orderBy(F.desc("count"), "feature").limit(CANDIDATES).collect()]
    number = {feature: i for i, feature in enumerate(candidates)}

    def held_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(letters, number)
        for batch in batches:
            held = [np.array([number[f] for f in reader.read(t)], np.uint16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(held, pa.binary()), batch.column(1)], ["held", "label"])

    table = sample.mapInArrow(held_candidates, "held binary, label int").toArrow()
    held = [np.frombuffer(h, np.uint16) for h in table["held"].to_pylist()]
    weights, bias = _fit(held, np.array(table["label"].to_pylist(), float), len(candidates))
    return ToxicityModel(letters, {candidates[i]: w for i, w in weights.items()}, bias)


def _fit(held: list[np.ndarray], label: np.ndarray, n_features: int) -> tuple[dict[int, float], float]:
    """Weights of the features that tell the classes apart best, and the bias."""
    if not n_features or label.min() == label.max():
        return {}, 30.0 if len(label) and label.all() else -30.0
    of = np.repeat(np.arange(len(held)), [len(h) for h in held])
    flat = np.concatenate(held).astype(np.int64)
    positive = np.bincount(flat, label[of], n_features)
    share, base = positive / np.maximum(np.bincount(flat, minlength=n_features), 1), label.mean()
    # The log-likelihood gained by knowing the feature, for features that speak for the label.
    gain = np.where(share > base, positive * np.log(np.maximum(share, 1e-9) / base), 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    place = np.full(n_features, -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(held), len(best) + 1), np.float32)
    x[:, -1] = 1
    used = place[flat] >= 0
    x[of[used], place[flat[used]]] = 1
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(12):  # Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - ridge @ w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + ridge, slope)
    return {int(f): float(v) for f, v in zip(best, w[:-1], strict=True)}, float(w[-1])


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = FeatureReader(model.letters, model.weights)
        for batch in texts:
            sums = batch.map(lambda t: model.bias + sum(model.weights[f] for f in sorted(reader.read(t))))
            yield 1 / (1 + np.exp(-sums.astype(float).clip(-30, 30)))

    return score(text)
