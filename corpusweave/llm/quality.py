"""A quality classifier learnt from good texts and unlabelled ones.

Only texts known to be good are trusted as examples. The others it learns from
are plain web text, good and bad mixed in a proportion that is estimated (the
class prior). The loss of calling unlabelled text bad, less the part that its
good texts cause, is an unbiased estimate of the loss on bad text; where it
falls below zero the model has begun to memorise, and the step is undone
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017).

A text is described by a few measures of its whole wording: repetition,
symbols, capitals, line and sentence shape. Training uses samples of bounded
size.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trusted and unlabelled texts to learn from, at most.
POSITIVES, UNLABELLED = 8_000, 16_000
HIDDEN = 24
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def measures(text: str | None) -> list[float]:
    """What the classifier sees of a text."""
    text = text or ""
    words, size = text.split(), max(len(text), 1)
    count = max(len(words), 1)
    lines, sentences = text.split("\n"), _SENTENCE.split(text)
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    upper = len(text) - len(re.sub(r"[A-ZÀ-ÖØ-Þ]+", "", text))
    symbols = len(re.findall(r"[^\w\s.,;:'\"()-]", text))
    often = Counter(words).most_common(1)
    pairs = len(set(zip(words, words[1:])))
    raw = text.encode("utf-8", "replace")
    return [
        np.log1p(len(words)),
        letters / size,
        upper / max(letters, 1),
        symbols / count,
        sum(map(len, words)) / count / 10,
        len(set(words)) / count,
        pairs / max(len(words) - 1, 1),
        often[0][1] / count if often else 0.0,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        len(set(lines)) / len(lines),
        len(set(sentences)) / len(sentences),
        np.log1p(count / len(sentences)),
        np.log1p(count / len(lines)),
        sum(len(w) <= 3 for w in words) / count,
        sum(not w[-1].isalnum() for w in words) / count,
        len(zlib.compress(raw, 1)) / max(len(raw), 1),
        text.count("|") / count,
        sum(map(str.isdigit, words)) / count,
    ]


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_answers(self.layers, (rows - self.centre) / self.spread)[1], -30, 30)))


def _answers(layers: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = layers
    hidden = np.tanh(np.clip(rows, -6, 6) @ inner + inner_bias)
    return hidden, hidden @ outer + outer_bias[0]


def _gradient(layers: list[np.ndarray], rows: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
    hidden, _ = _answers(layers, rows)
    back = slope[:, None] * layers[2] * (1 - hidden**2)
    return [np.clip(rows, -6, 6).T @ back, back.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01) -> QualityModel:
    """Minimises the non-negative risk by Adam steps over batches of both samples."""
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, unlabelled = (good - centre) / spread, (unlabelled - centre) / spread
    draw = np.random.default_rng(0)
    layers = [draw.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    sigmoid = lambda a: 1 / (1 + np.exp(-np.clip(a, -30, 30)))
    for step in range(1, steps + 1):
        p = good[draw.integers(0, len(good), min(1024, len(good)))]
        u = unlabelled[draw.integers(0, len(unlabelled), min(2048, len(unlabelled)))]
        at_p, at_u = _answers(layers, p)[1], _answers(layers, u)[1]
        # Logistic loss: log(1 + e^a) of calling a text bad, log(1 + e^-a) good.
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_bad = [g - h for g, h in zip(_gradient(layers, u, sigmoid(at_u) / len(u)), _gradient(layers, p, prior * sigmoid(at_p) / len(p)))]
        if bad_risk < 0:
            change = [-g for g in as_bad]
        else:
            change = [g + h for g, h in zip(as_bad, _gradient(layers, p, -prior * sigmoid(-at_p) / len(p)))]
        pace = rate * (1 - step / (steps + 1))
        for n, g in enumerate(change):
            g = g + 1e-4 * layers[n]
            means[n] = 0.9 * means[n] + 0.1 * g
            squares[n] = 0.99 * squares[n] + 0.01 * g**2
            layers[n] = layers[n] - pace * (means[n] / (1 - 0.9**step)) / (np.sqrt(squares[n] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(centre, spread, layers)


def _sampled(texts: DataFrame, text_col: str, most: int) -> np.ndarray:
    """Measures of up to about ``most`` texts, spread evenly over all, the same
    ones on every run. Of equal texts as large a share is taken as of all."""
    measure = F.pandas_udf(lambda t: pd.Series([measures(x) for x in t], dtype=object), "array<double>")
    share = min(1.0, most / max(texts.count(), 1))
    rows = texts.select(F.xxhash64(text_col, F.lit("sample")).alias("hash"), F.col(text_col).alias("text"))
    # The hash, from 0 to 1, decides whether the fraction of a copy counts as one.
    taken = F.floor(F.count("*") * share + F.pmod("hash", F.lit(1_000_000)) / 1_000_000)
    chosen = rows.groupBy("hash").agg(taken.alias("taken")).where("taken > 0")
    # One row for each text, so no more than about ``most``.
    once = rows.join(F.broadcast(chosen), "hash").groupBy("hash", "taken").agg(F.first("text").alias("text"))
    found = once.select("hash", "taken", measure("text").alias("m")).collect()
    found.sort(key=lambda r: r["hash"])
    return np.repeat(np.array([r["m"] for r in found]), [r["taken"] for r in found], axis=0) if found else np.array([])


def train(good: DataFrame, unlabelled: DataFrame, prior: float, text_col: str = "text") -> QualityModel | None:
    """A model from texts known to be good, unlabelled texts, and the estimated
    share of good ones among these. Without rows of either kind there is none."""
    p, u = _sampled(good, text_col, POSITIVES), _sampled(unlabelled, text_col, UNLABELLED)
    return fit(p, u, prior) if len(p) and len(u) else None


def score(model: QualityModel | None, text: str) -> Column:
    """How likely a text is good, from 0 to 1. Null counts as empty; without a
    model every text scores 0.5."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(np.array([measures(t) for t in texts]).reshape(len(texts), -1)) if model and len(texts) else 0.5, index=range(len(texts)))

    return of(F.col(text))
