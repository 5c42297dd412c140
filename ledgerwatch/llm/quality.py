"""Quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.labels import sampled
from ledgerwatch.llm.text import grouped_texts, hashed_words, mapped

#: Byte classes whose shares describe how a text is written.
_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()?-",
    b"!", b"|", b"#*$%&<>=_@~^\\/[]{}+`", bytes(range(128, 256)),
]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number


class QualityModel(NamedTuple):
    """A network of one hidden layer over standardised features, and the share of good
    texts it was trained for."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one((features - self.mean) / self.scale) @ self.hidden)
        return _with_one(inner) @ self.out


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of byte classes, length, word length, and how far words
    repeat: anywhere, next to themselves, and as pairs. An empty text has zeros."""
    out = np.zeros((len(texts), len(_CLASSES) + 6))
    for k, text in enumerate(texts):
        if text:
            shares = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1) / len(text)
            out[k, : len(_CLASSES) + 1] = np.sqrt(shares)
    words, bounds = hashed_words(texts)
    same = np.append(words[1:] == words[:-1], False) if len(words) else np.zeros(0, bool)
    for k in np.flatnonzero(np.diff(bounds)):
        own = words[bounds[k] : bounds[k + 1]]
        n, pairs = len(own), own[1:] * np.uint64(3) + own[:-1]
        alike = [len(np.unique(x)) / max(len(x), 1) for x in (own, pairs)]
        twice = same[bounds[k] : bounds[k + 1] - 1].mean() if n > 1 else 0.0
        out[k, len(_CLASSES) + 1 :] = [np.log1p(n) / 5, np.log(len(texts[k]) / n), *alike, twice]
    return out


def _features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first, texts in grouped_texts(batch.column(1)):
        rows = text_features(texts).tolist()
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(rows, pa.list_(pa.float64()))], ["good", "features"])


def positive_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from the scores of both.

    Above any threshold the unlabelled hold at least that share of what the positives hold.
    The smallest such ratio over the thresholds is the estimate. Only thresholds that half
    of the positives or more exceed are tried: higher ones tell good texts from good texts."""
    levels = np.quantile(positive, np.linspace(0.01, 0.5, 50))
    above = np.array([(unlabelled >= level).mean() / max((positive >= level).mean(), 1e-9) for level in levels])
    return float(np.clip(above.min(), 0.05, 0.99))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int, width: int, seed: int) -> QualityModel:
    """Gradient descent (Adam) on the non-negative risk, or with no prior on telling the
    positives from the unlabelled, from which a prior can be read off."""
    rng = np.random.default_rng(seed)
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 0.01
    weights = [rng.normal(0, 0.3, (both.shape[1] + 1, width)), rng.normal(0, 0.1, width + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    size = 1000
    for step in range(1, steps + 1):
        drawn = [x[rng.integers(0, len(x), size)] for x in (positive, unlabelled)]
        x = _with_one((np.vstack(drawn) - mean) / scale)
        inner = np.tanh(x @ weights[0])
        chance = 1 / (1 + np.exp(-np.clip(_with_one(inner) @ weights[1], -30, 30)))
        slope = np.zeros(2 * size)
        if prior is None:
            slope[:size], slope[size:] = (chance[:size] - 1) / size, chance[size:] / size
        else:
            loss = -np.log(np.maximum(1 - chance, 1e-12))
            negative = loss[size:].mean() - prior * loss[:size].mean()
            sign = 1.0 if negative >= 0 else -1.0
            slope[:size] = -sign * prior * chance[:size] / size
            slope[size:] = sign * chance[size:] / size
            if sign > 0:
                slope[:size] += prior * (chance[:size] - 1) / size
        back = np.outer(slope, weights[1][:-1]) * (1 - inner**2)
        for w, m, g in zip(weights, moments, (x.T @ back, _with_one(inner).T @ slope), strict=True):
            g = g + 1e-5 * w
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            w -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[0], weights[1], 0.5 if prior is None else prior)


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_texts: int = 12_000,
    steps: int = 1500,
    width: int = 16,
    seed: int = 11,
) -> QualityModel:
    """Learn quality from ``trusted``, the ids of documents known to be good, and from
    unlabelled documents, of which it is unknown.

    About ``most_texts`` of each are drawn, so that the model is fitted in bounded memory.
    First a classifier tells the two sets apart, and from its scores the share of good texts
    among the unlabelled is estimated. Then the non-negative unbiased risk is minimised:
    the loss of positives as good, times the prior, plus the loss of the unlabelled as bad
    less what the positives among them account for. Where that difference falls below zero
    the model has begun to learn the sample by heart and is stepped back.

    Without trusted documents nothing can be learned, and a ValueError says so.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    good = sampled(trusted.select(F.col(id_col).alias("id")).dropna().distinct(), "id", most_texts, seed).withColumn("good", F.lit(1))
    chosen = texts.join(good, "id").select("good", "text").unionByName(sampled(texts, "id", most_texts, seed + 1).select(F.lit(0).alias("good"), "text"))
    rows = mapped(chosen, _features, "good int, features array<double>").toPandas()
    features, is_good = np.array(rows["features"].tolist()), rows["good"].to_numpy() == 1
    if not is_good.any():
        raise ValueError("no trusted document has a text to learn from")
    order = np.lexsort((*features.T, is_good))
    features, is_good = features[order], is_good[order]
    positive, unlabelled = features[is_good], features[~is_good]
    apart = _fit(positive, unlabelled, None, steps // 3, width, seed)
    prior = positive_share(apart.logits(positive), apart.logits(unlabelled))
    return _fit(positive, unlabelled, prior, steps, width, seed)


def _score(batch: pa.RecordBatch, model: QualityModel) -> Iterator[pa.RecordBatch]:
    for first, texts in grouped_texts(batch.column(1)):
        scores = 1 / (1 + np.exp(-np.clip(model.logits(text_features(texts)), -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(scores)], ["id", "score"])


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each document is good: (id, ``score`` from 0 to 1). A missing text
    counts as empty and is scored too. Repeated rows are scored each for itself, and other
    columns are ignored."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return mapped(texts, partial(_score, model=model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def _good(batch: pa.RecordBatch, model: QualityModel, text_col: str, least: float) -> Iterator[pa.RecordBatch]:
    texts = batch.column(text_col).cast(pa.binary())
    for first, group in grouped_texts(texts):
        scores = 1 / (1 + np.exp(-np.clip(model.logits(text_features(group)), -30, 30)))
        yield batch.slice(first, len(group)).filter(pa.array(scores >= least))


def drop_poor(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``least``. Rows are judged where they are
    read, with no shuffle, and keep all their columns."""
    return docs.mapInArrow(
        lambda batches: (kept for batch in batches for kept in _good(batch, model, text_col, least)), docs.schema
    )
