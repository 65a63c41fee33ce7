"""Toxicity of texts from averaged subword embeddings.

A text is read as character n-grams inside words. Each n-gram has an embedding,
a window's embeddings are averaged and a linear softmax turns the average into a
probability; embeddings and softmax are trained together. Words never seen in
training share n-grams, and so vectors, with the known words they resemble. The
score of a text is that of its most toxic window, so a few bad words in a long
text count as much as in a short one.

A null or empty text has no n-grams and gets the score of an empty window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.hashing import PIECE, SPACE, Substrings, release_memory
from vantage.llm.samples import labelled_texts

SIZES = (3, 4, 5, 6)
BITS = 18
WINDOW = 32


class SubwordModel(NamedTuple):
    """Each n-gram's part of the toxic-minus-clean logit, and the logit of an empty window."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        logits = [max(_best_windows(ids, self.weights)[0][1] for ids in _pieces(text)) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits) + self.bias, -30, 30))), dtype="float64")


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    data = b" " + (text or "").lower().encode("utf-8", "replace") + b" "
    for at in range(0, len(data), PIECE):
        yield _ngrams(data[at : at + PIECE + WINDOW])


def _ngrams(data: bytes) -> np.ndarray:
    """Bucket of the n-gram of each size at each byte, or -1 where it would cross a space."""
    raw = np.frombuffer(data, np.uint8)
    spaces = np.concatenate(([0], np.cumsum(SPACE[raw])))
    hashes = Substrings(raw)
    out = np.full((len(SIZES), len(raw)), -1, np.int32)
    for row, size in zip(out, SIZES, strict=True):
        count = len(raw) - size + 1
        if count > 0:
            inside = spaces[size - 1 :][:count] == spaces[1 : count + 1]
            row[:count] = np.where(inside, hashes.windows(size) >> np.uint64(64 - BITS), -1)
    return out


def _best_windows(ids: np.ndarray, weights: np.ndarray, most: int = 1) -> list[tuple[int, float]]:
    """Start and mean n-gram weight of the windows with the largest means, apart from each other."""
    known = ids >= 0
    total = np.concatenate(([0.0], np.cumsum(np.where(known, weights[ids], 0).sum(0, dtype=np.float64))))
    count = np.concatenate(([0], np.cumsum(known.sum(0))))
    width = min(WINDOW, ids.shape[1])
    means = (total[width:] - total[:-width]) / np.maximum(count[width:] - count[:-width], width)
    found = []
    for _ in range(most):
        at = int(np.argmax(means))
        if found and means[at] == -np.inf:
            break
        found.append((at, float(means[at])))
        if most > 1:
            means[max(0, at - width) : at + width] = -np.inf
    return found


def fit(sample: pd.DataFrame, dims: int = 3, passes: int = 3, steps: int = 30, least: int = 15, decay: float = 0.1) -> SubwordModel:
    """Train on ``text, label`` rows (label 1: toxic).

    A label speaks of a whole text, while its toxic words may fill one sentence.
    Each pass therefore picks the window that looks most toxic so far in every
    text and trains on those windows. The windows of clean texts are kept from
    pass to pass, since every window of a clean text is clean.

    N-grams in fewer than ``least`` texts are left out, as they would be learnt by
    heart. Every fourth text is kept back to set the bar between the classes.
    """
    kept_back = np.arange(len(sample)) % 4 == 3
    model = _fit(sample[~kept_back], dims, passes, steps, least, decay)
    return model._replace(bias=model.bias - _bar(model, sample[kept_back]))


def _bar(model: SubwordModel, sample: pd.DataFrame) -> float:
    """The logit that best parts clean from toxic texts; a wrongly rejected text counts three times.

    It lies above that of an empty window, so words never met in training do not make a text toxic.
    """
    chance, labels = model.scores(sample.text).to_numpy(), sample.label.to_numpy()
    least = model.bias + 0.5
    if len(set(labels)) < 2:
        return max(0.0, least)
    logits = np.log(chance / (1 - chance))
    bars = np.sort(logits)
    bars = (bars[1:] + bars[:-1]) / 2
    missed = np.searchsorted(np.sort(logits[labels == 1]), bars) / (labels == 1).sum()
    wrong = 1 - np.searchsorted(np.sort(logits[labels == 0]), bars) / (labels == 0).sum()
    cost = missed + 3 * wrong
    return max(least, float(np.median(bars[cost == cost.min()])))


def _fit(sample: pd.DataFrame, dims: int, passes: int, steps: int, least: int, decay: float) -> SubwordModel:
    labels = sample.label.to_numpy()
    if len(set(labels)) < 2:
        return SubwordModel(np.zeros(1 << BITS, np.float32), -2.0 if not labels.any() else 2.0)
    grams = [_ngrams(b" " + text.lower().encode("utf-8", "replace") + b" ") for text in sample.text]
    seen = np.zeros((2, 1 << BITS))
    for ids, label in zip(grams, labels, strict=True):
        seen[label, np.unique(ids[ids >= 0])] += 1
    share = (seen + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    common = seen.sum(0) >= least
    weights = np.where(common, np.log(share[1] / share[0]), 0).clip(0, None).astype(np.float32)
    model, clean, rng = SubwordModel(weights, 0.0), [], np.random.default_rng(1)
    for _ in range(passes):
        best = [_best_windows(ids, model.weights, 4) for ids in grams]
        bar = np.quantile([found[0][1] for found, label in zip(best, labels, strict=True) if not label], 0.95)
        toxic = []
        for ids, label, found in zip(grams, labels, best, strict=True):
            starts = [found[0][0], *(at for at, score in found[1:] if score > bar)]
            if not label:
                starts = [found[0][0], *rng.integers(0, ids.shape[1], 2)]
            for at in starts:
                part = ids[:, at : at + WINDOW]
                (toxic if label else clean).append(part[(part >= 0) & common[part]])
        model = _train(toxic + clean, np.repeat([1, 0], [len(toxic), len(clean)]), dims, steps, decay)
    return model


def _train(windows: list[np.ndarray], labels: np.ndarray, dims: int, steps: int, decay: float) -> SubwordModel:
    """Full-batch Adam on the embeddings, the softmax weights and its bias."""
    used, flat = np.unique(np.concatenate(windows), return_inverse=True)
    size = np.array([max(len(w), WINDOW) for w in windows], np.float32)
    owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    order = np.argsort(flat, kind="stable")
    first = np.searchsorted(flat[order], np.arange(len(used)))
    by_gram = owner[order]
    rng = np.random.default_rng(1)
    params = [rng.normal(0, 0.1, (len(used), dims)).astype(np.float32), rng.normal(0, 1, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    balance = (0.5 / np.bincount(labels, minlength=2))[labels].astype(np.float32)[:, None]
    target = np.eye(2, dtype=np.float32)[labels]
    for step in range(1, steps + 1):
        vectors, linear, bias = params
        mean = np.stack([np.bincount(owner, vectors[flat, d], len(windows)) for d in range(dims)], 1).astype(np.float32) / size[:, None]
        logits = 10 * mean @ linear + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = balance * (chance / chance.sum(1, keepdims=True) - target)
        back = 10 * error @ linear.T / size[:, None]
        slopes = [np.add.reduceat(back[by_gram], first) + decay * vectors / len(used), 10 * mean.T @ error + decay * linear, error.sum(0)]
        for p, g, (m, v) in zip(params, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    vectors, linear, bias = params
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = 10 * vectors @ (linear[:, 1] - linear[:, 0])
    return SubwordModel(weights, float(bias[1] - bias[0]))


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = 1_500) -> SubwordModel:
    """Fit on at most ``rows`` labelled texts of each class."""
    return fit(labelled_texts(documents, labels, "toxic", rows))


def toxicity(text: Column, model: SubwordModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = model.scores(texts)
        release_memory()
        return found

    return score(text)
