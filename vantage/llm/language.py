"""Language of texts by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a
row is the product of their vectors, each rotated by its place, and a text's
profile is the sum over its letter triples. A language's profile is the sum over
its known texts, and a text gets the language whose profile has the largest
cosine with its own. A null text, or one without letters, is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.hashing import PerProcess

DIMS = 512
UNKNOWN = "und"
#: Texts are taken together up to so many characters, which bounds the memory of a step.
BLOCK = 200_000


@PerProcess
def _letters() -> np.ndarray:
    """True for the code points that are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _random_signs(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMS).astype(np.float32) * 2 - 1


_letter_vector = PerProcess(_random_signs, 20_000)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; zero where the text has no letter."""
    out, begin, size = np.zeros((len(texts), DIMS), np.float32), 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= BLOCK or end == len(texts):
            _add_profiles(texts[begin:end], out[begin:end])
            begin, size = end, 0
    return out


def _add_profiles(texts: list[str | None], out: np.ndarray) -> None:
    pieces = [(row, (text or "")[at : at + BLOCK]) for row, text in enumerate(texts) for at in range(0, len(text or ""), BLOCK)]
    for first in range(0, len(pieces), 512):
        part = pieces[first : first + 512]
        codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "replace"), np.uint32) for _, t in part]
        owner, flat = np.repeat(np.arange(len(part)), [len(c) for c in codes]), np.concatenate(codes)
        flat = np.where(_letters()[flat], flat, 32)
        keep = np.concatenate(([True], (flat[1:] != 32) | (flat[:-1] != 32)))
        owner, flat = owner[keep], flat[keep]
        present = np.flatnonzero(np.bincount(flat))
        if len(present) < 2:
            continue
        place = np.zeros(present[-1] + 1, np.int64)
        place[present] = np.arange(len(present))
        index, base = place[flat], len(present)
        triple = (index[:-2] * base + index[1:-1]) * base + index[2:]
        # A space between two pieces ends one and begins the next, but does not join them.
        inside = (owner[:-2] == owner[2:]) | (flat[1:-1] != 32)
        triple, row = triple[inside], np.array([row for row, _ in part])[owner[1:-1][inside]]
        used, column = np.unique(triple, return_inverse=True)
        single = np.stack([_letter_vector(int(c)) for c in present])
        vectors = np.roll(single, 2, 1)[used // base**2] * np.roll(single, 1, 1)[used // base % base] * single[used % base]
        rows, row = np.unique(row, return_inverse=True)
        for low in range(0, len(rows), 64):
            inside = (row >= low) & (row < low + 64)
            count = min(64, len(rows) - low)
            times = np.bincount((row[inside] - low) * len(used) + column[inside], minlength=count * len(used))
            out[rows[low : low + count]] += times.reshape(count, len(used)).astype(np.float32) @ vectors


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_on(documents: DataFrame, per_language: int = 1_000) -> dict[str, np.ndarray]:
    """Profiles of the languages named in ``lang``, from about ``per_language`` whole texts of each.

    The texts are drawn by the hash of their ``doc_id``. Their profiles are added up in Spark, so only sums reach the driver.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    texts = known.groupBy("lang").agg(F.ceil(F.count("*") / per_language).alias("every"))
    drawn = known.join(texts, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.col("every")) == 0).select("lang", "text")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _unit(profiles(list(batch.text)))
            for lang, rows in batch.reset_index(drop=True).groupby("lang").groups.items():
                yield pd.DataFrame({"lang": lang, "place": np.arange(DIMS), "total": units[rows].sum(0, dtype=float)})

    sums = drawn.mapInPandas(add_up, "lang string, place int, total double").groupBy("lang", "place").agg(F.sum("total").alias("total")).toPandas()
    return {lang: part.sort_values("place").total.to_numpy(np.float32) for lang, part in sums.groupby("lang")}


def language(text: Column, known: dict[str, np.ndarray]) -> Column:
    """A struct ``lang, score`` with the nearest language and its cosine (negative: 0)."""
    names = np.array([*sorted(known), UNKNOWN], dtype=object)
    table = _unit(np.stack([known[n] for n in names[:-1]])) if known else np.zeros((0, DIMS), np.float32)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        own = profiles(list(texts))
        if not len(table):
            return pd.DataFrame({"lang": [UNKNOWN] * len(own), "score": np.zeros(len(own))})
        # Rounded, as the last digits may depend on which texts are multiplied together.
        cosines = (_unit(own) @ table.T).round(5)
        found = own.any(1)
        best = np.where(found, cosines.argmax(1), len(names) - 1)
        return pd.DataFrame({"lang": names[best], "score": np.where(found, cosines.max(1), 0).clip(0, 1).astype(float)})

    return nearest(text)
