"""Bounded samples of labelled texts, and the hold-out rule that keeps the rest for checking."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of its key's text (null: part 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, chars: int = 20_000) -> pd.DataFrame:
    """At most ``rows`` texts of each value of ``label``, as ``text, label``, for fitting a model.

    Labels are drawn by the hash of their ``doc_id``, so every run draws the same
    ones. Texts over ``chars`` characters are left out of the sample only, which
    bounds what the driver receives. Repeated ids, missing texts and null labels are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = [known.filter(F.col("label") == value).orderBy(*order).limit(rows) for value in (0, 1)]
    texts = documents.select("doc_id", "text").filter(F.length("text").between(1, chars))
    found = texts.join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")[["text", "label"]].reset_index(drop=True)
