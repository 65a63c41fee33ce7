"""Quality of texts from boosted trees over document statistics.

Each text becomes a row of statistics (shares of character kinds, word lengths,
repetition). Trees are grown on histograms of the binned statistics and kept as
arrays, which all texts of a batch walk through together.

A null or empty text has statistics of zero and is scored like any other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.hashing import SPACE, word_hashes, word_spans
from vantage.llm.samples import labelled_texts

_KINDS = np.full(256, 5)
_KINDS[128:] = 0
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b" \t\n\v\f\r")):
    _KINDS[list(_members)] = _kind
BINS = 64


def statistics(text: str | None) -> list[float]:
    """Shares of character kinds, and figures on words, lines and repetition."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * 14
    raw = np.frombuffer(data, np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=6) / len(raw)
    starts, ends = word_spans(raw)
    words = max(1, len(starts))
    lengths = ends - starts if len(starts) else np.zeros(1, int)
    repeats = np.unique(word_hashes(text), return_counts=True)[1] if len(starts) else np.ones(1, int)
    lines = [line for line in data.split(b"\n") if line.strip()]
    marked = np.count_nonzero(_KINDS[raw[ends - 1]] == 5) / words if len(starts) else 0.0
    return [
        *kinds, np.log1p(len(raw)), lengths.mean(), lengths.std(), len(repeats) / words, repeats.max() / words,
        len(set(lines)) / max(1, len(lines)), words / max(1, len(lines)), marked,
    ]


class Trees(NamedTuple):
    """Complete binary trees: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        logit = np.full(len(rows), self.start)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            logit += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on the logistic loss."""
    mean = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start, inner, features = float(np.log(mean / (1 - mean))), 2**depth - 1, rows.shape[1]
    if not len(rows):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], 1)
    cell = binned + np.arange(features) * BINS
    logit, grown = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-logit))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            low, count = 2**level - 1, 2**level
            where = ((node - low)[:, None] * features * BINS + cell).ravel()
            g, h = (np.bincount(where, np.repeat(x, features), count * features * BINS).reshape(count, features, BINS).cumsum(2) for x in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(count, -1).argmax(1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            f, b = np.divmod(best, BINS)
            feature[low : low + count] = f
            threshold[low : low + count] = np.where(useful, edges[f, np.minimum(b, BINS - 2)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaf = rate * g / (h + 1)
        logit += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    return Trees(*(np.stack(x) for x in zip(*grown, strict=True)), start)


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = 3_000) -> Trees:
    """Fit on at most ``rows`` labelled texts of each class."""
    sample = labelled_texts(documents, labels, "quality", rows)
    return fit(np.array([statistics(t) for t in sample.text]).reshape(-1, 14), sample.label.to_numpy())


def quality(text: Column, model: Trees) -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts]).reshape(-1, 14)))

    return score(text)
