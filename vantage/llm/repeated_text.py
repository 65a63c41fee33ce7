"""Passages that occur more than once in a corpus, found by sorting suffixes only as deep as a match must reach.

A repeated passage is a string of ``width`` bytes that also starts somewhere else,
in the same text or another one. A full suffix array would order every suffix of
the corpus to its end. Here suffixes are ordered digit by digit, from the most
significant one, and those that stand alone after a digit leave the sort:

1. The first digit is 64 bytes long. Only one suffix in every stretch of ``width``
   bytes takes part, the one whose digit has the smallest hash there, so equal
   passages always send equal suffixes.
2. The second digit is all text around that suffix which any passage holding it can cover.
   Suffixes still equal here are repeated throughout.
3. The rest differ somewhere near: the end of a shared passage. Their passages of ``width``
   bytes are sorted one by one, in groups that share the first digit.

Digits are compared by 64-bit hashes. Null texts are empty; texts shorter than
``width`` hold no passage. Repeated rows count as different places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from vantage.llm.hashing import PIECE, Substrings
from vantage.session import new_run_dir

DIGIT = 64
_PLACE = np.uint64((1 << 21) - 1)
#: Bytes of text whose passages one task sorts together.
PART = 8 << 20


def row_key(documents: DataFrame) -> Column:
    """Tells rows apart by id and text, so that ids may be null or repeated."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    rows = np.full(-(-len(values) // size) * size, 2**64 - 1, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - size + 1], ahead[size - 1 : len(values)])


def _suffixes(data: bytes, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each run of passages with the same smallest digit: start, passages, the digit and the text they cover."""
    for at in range(0, len(data) - width + 1, PIECE):
        piece = data[at : at + PIECE + width - 1]
        text = Substrings(piece)
        digits = text.windows(DIGIT)
        least = _sliding_least((digits & ~_PLACE) | np.arange(len(digits), dtype=np.uint64), width - DIGIT + 1)
        place = (least & _PLACE).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        ends = np.concatenate((starts[1:], [len(place)]))
        yield starts + at, ends - starts, digits[place[starts]].view(np.int64), text.between(starts, ends - 1 + width).view(np.int64)


def _first_digits(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, rows = batch["key"].to_numpy(), [], 0
            for at, text in enumerate(batch["text"]):
                for found in _suffixes((text.as_py() or "").encode("utf-8", "replace"), width):
                    parts.append((np.full(len(found[0]), keys[at]), *found))
                    rows += len(found[0])
                if parts and (rows > 100_000 or at == batch.num_rows - 1):
                    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "start", "passages", "digit", "span"])
                    parts, rows = [], 0

    return read


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each place named in ``places``."""
    names = ["digit", "part", "parts", "known", "start", "key"]
    for batch in batches:
        rows, texts, size = [], [], 0
        for at, (key, text, places) in enumerate(zip(batch["key"], batch["text"], batch["places"], strict=True), 1):
            data = text.as_py().encode("utf-8", "replace")
            for p in places.as_py():
                rows.append((p["digit"], p["part"], p["parts"], p["known"], p["start"], key.as_py()))
                texts.append(data[p["start"] : p["start"] + p["size"]])
                size += p["size"]
            if rows and (size > 8_000_000 or at == batch.num_rows):
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*rows, strict=True)), pa.array(texts, pa.binary())], [*names, "passage"])
                rows, texts, size = [], [], 0


def _sort_passages(width: int):
    """Find the passages that repeat within groups of equal first digit.

    Rows without ``passage`` are spans that repeat. A group too large for one task
    comes in parts, which also report their passages for a last comparison.
    """

    def sort(rows: list[dict]) -> pa.RecordBatch:
        sizes = np.array([len(r["passage"]) - width + 1 for r in rows])
        begins = np.cumsum([0, *(len(r["passage"]) for r in rows[:-1])])
        owner = np.repeat(np.arange(len(rows)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = Substrings(b"".join(r["passage"] for r in rows)).windows(width)[np.repeat(begins, sizes) + offset]
        known, split = np.array([r["known"] for r in rows])[owner], np.array([r["parts"] > 1 for r in rows])[owner]
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = ((np.bincount(same) > 1) | (np.bincount(same, known) > 0))[same]
        start = np.array([r["start"] for r in rows])[owner] + offset
        key = np.array([r["key"] for r in rows])[owner]
        hit = np.flatnonzero(repeated & ~known)
        new = np.ones(len(hit), bool)
        new[1:] = (owner[hit[1:]] != owner[hit[:-1]]) | (hit[1:] != hit[:-1] + 1)
        opens = hit[new]
        closes = hit[np.concatenate((np.flatnonzero(new)[1:], [len(hit)])) - 1] if len(hit) else hit
        alone = np.flatnonzero(split & ~repeated)
        leads = np.zeros(len(hashes), bool)
        leads[first] = True
        leads = np.flatnonzero(leads & split & repeated)
        lengths = [len(opens), len(alone), len(leads)]
        kind = np.repeat([0, 1, 2], lengths)
        rows_at = np.concatenate((opens, alone, leads))
        stop = start[np.concatenate((closes, alone, leads))] + width
        passage = pa.array(hashes[rows_at].view(np.int64), mask=kind == 0)
        return pa.RecordBatch.from_arrays([pa.array(key[rows_at]), pa.array(start[rows_at]), pa.array(stop), passage, pa.array(np.where(kind == 2, 2, 1))], ["key", "start", "stop", "passage", "places"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                group = row["digit"], row["part"]
                if size > PIECE and group != last:
                    yield sort(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["passage"])
                last = group
        if waiting:
            yield sort(waiting)

    return read


def repeated_spans(spark: SparkSession, documents: DataFrame, width: int = 400) -> DataFrame:
    """``key, spans``: for each row (by ``row_key``) with repeated passages, the ``start, stop`` bytes they cover.

    Spans of one row may overlap or touch. ``width`` must exceed 64.
    """
    folder = new_run_dir(spark, "repeated_text")
    texts = documents.select(row_key(documents).alias("key"), "text")
    texts.mapInArrow(_first_digits(width), "key long, start long, passages long, digit long, span long").write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    tied = suffixes.groupBy("digit").agg(F.count("*").alias("n"), F.min("span").alias("least"), F.max("span").alias("most")).filter("n > 1")
    # Written first: between two stored tables Spark deals a frequent digit's suffixes out to several tasks.
    tied.select("digit", (F.col("least") != F.col("most")).alias("mixed")).write.parquet(f"{folder}/digits")
    suffixes.join(spark.read.parquet(f"{folder}/digits"), "digit").write.parquet(f"{folder}/tied")
    tied = spark.read.parquet(f"{folder}/tied")
    stop = (F.col("start") + F.col("passages") - 1 + width).alias("stop")
    spans = tied.filter("NOT mixed").select("key", "start", stop)

    mixed = tied.filter("mixed")
    kinds = mixed.groupBy("digit", "span").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "passages")).alias("one"))
    spans = spans.unionAll(mixed.join(kinds.filter("n > 1"), ["digit", "span"]).select("key", "start", stop))
    size = F.col("one.passages") - 1 + width
    parts = kinds.groupBy("digit").agg(F.ceil(F.sum(size) / PART).cast("int").alias("parts"))
    place = F.struct("digit", F.pmod("span", "parts").cast("int").alias("part"), "parts", (F.col("n") > 1).alias("known"), "one.start", size.cast("int").alias("size"))
    places = kinds.join(parts, "digit").groupBy(F.col("one.key").alias("key")).agg(F.collect_list(place).alias("places"))
    cut = texts.join(places, "key").mapInArrow(_cut_out, "digit long, part long, parts long, known boolean, start long, key long, passage binary")
    dealt = cut.repartition("digit", "part").sortWithinPartitions("digit", "part")
    dealt.mapInArrow(_sort_passages(width), "key long, start long, stop long, passage long, places long").write.parquet(f"{folder}/sorted")
    found = spark.read.parquet(f"{folder}/sorted")
    split = found.filter("passage IS NOT NULL")
    again = split.groupBy("passage").agg(F.sum("places").alias("n")).filter("n > 1")
    across = split.filter("places = 1").join(again, "passage", "left_semi")
    for more in (found.filter("passage IS NULL"), across):
        spans = spans.unionAll(more.select("key", "start", "stop"))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


@F.arrow_udf(StructType().add("kept", BinaryType()).add("removed", LongType()).add("runs", LongType()))
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """A text without its spans, as UTF-8 bytes, with the bytes removed and in how many runs."""
    kept, removed, runs = [], [], []
    for text, cuts in zip(texts, spans, strict=True):
        data = (text.as_py() or "").encode("utf-8", "replace")
        parts, at, count = [], 0, 0
        if cuts.is_valid:
            starts, stops = (cuts.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(starts, kind="stable")
            starts, stops = starts[order], np.maximum.accumulate(stops[order])
            fresh = np.concatenate(([True], starts[1:] > stops[:-1]))
            ends = stops[np.concatenate((np.flatnonzero(fresh)[1:] - 1, [len(stops) - 1]))]
            for start, stop in zip(starts[fresh].tolist(), ends.tolist(), strict=True):
                parts.append(data[at:start])
                at, count = stop, count + 1
        kept.append(b"".join([*parts, data[at:]]))
        removed.append(len(data) - len(kept[-1]))
        runs.append(count)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "removed", "runs"])


def without_repeats(spark: SparkSession, documents: DataFrame, width: int = 400, shorter: int | None = None) -> DataFrame:
    """The documents with a struct ``_cut`` of what is left of the text (see ``cut_spans``).

    With ``shorter``, the column ``_shorter`` also counts the bytes in passages of so many bytes that repeat. They are not cut.
    """
    keyed = documents.withColumn("_key", row_key(documents))
    for name, size in (("_spans", width), ("_more", shorter)):
        if size:
            keyed = keyed.join(repeated_spans(spark, documents, size).select(F.col("key").alias("_key"), F.col("spans").alias(name)), "_key", "left")
    if shorter:
        keyed = keyed.withColumn("_shorter", cut_spans("text", "_more")["removed"]).drop("_more")
    return keyed.withColumn("_cut", cut_spans("text", "_spans")).drop("_key", "_spans")
