"""How the sources of a language differ in their words, from exact counts over the whole corpus.

A term is a run of letters (anything beyond ASCII counts as one). Each language keeps the
terms that enough of its documents hold. A source's price of a term is its smoothed share of
the source's words, in billionths.

Two sources are compared term by term. Each has its counts as arrays sorted by term number. One
task gets the arrays of one pair of sources, leaps through the longer one to the terms of the
shorter, and prices what both have, what one has, and what neither has, once for both directions.
Large vocabularies are cut into blocks whose sums add up.

Null texts, languages and sources count as empty ones. A source without terms is compared like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.llm.hashing import LOWER
from vantage.session import new_run_dir

#: Added to every count, so that a term which a source lacks has a price too.
SMOOTHING = 5
UNIT = 10**9
#: Letters in lower case; everything that parts terms becomes a space.
_TERMS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER)
#: Bytes of text split at a time, and counts that a task holds before it passes them on.
PIECE = 1 << 20
HELD = 200_000
#: Terms in a block, about.
BLOCK = 50_000


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in parts of bounded size."""
    data, at = text.encode("utf-8", "replace").translate(_TERMS), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms, and documents that hold them, for each language and source met."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        columns = []
        for group, (terms, documents) in found.items():
            names = [pa.array([name] * (len(terms) + 1), pa.string()) for name in group]
            numbers = [pa.array([0, *x], pa.int64()) for x in (terms.values(), map(documents.__getitem__, terms))]
            columns.append([*names, pa.array([None, *terms], pa.binary()).cast(pa.string()), *numbers])
        found.clear()
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*columns, strict=True)], ["lang", "source", "term", "times", "documents"])

    held = 0
    for batch in batches:
        for text, *group in zip(*(batch[name].to_pylist() for name in ("text", "lang", "source")), strict=True):
            terms, documents = found.setdefault(tuple(group), (Counter(), Counter()))
            before, own = len(terms), set()
            for piece in _pieces(text):
                terms.update(piece)
                own.update(piece)
            documents.update(own)
            held += 1 + len(terms) - before
            if held > HELD:
                yield counted()
                held = 0
    if found:
        yield counted()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, times, documents``; every source also has a row with a null term and counts of zero."""
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    parts = rows.mapInArrow(_count, "lang string, source string, term string, times long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def _price(times: str, total: str) -> Column:
    """1 + the smoothed share in billionths; decimals keep the product exact."""
    return 1 + F.expr(f"(cast({times} + {SMOOTHING} AS decimal(20, 0)) * {UNIT}) DIV {total}")


def prices(times: np.ndarray, total: int) -> np.ndarray:
    """As ``_price``, by long division to the base 1,000, which stays exact for totals up to 2 ** 53."""
    rest, price = times + SMOOTHING, np.zeros(len(times), np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1_000, total)
        price = price * 1_000 + digit
    return price + 1


def divergence(ours: tuple[np.ndarray, np.ndarray, int], theirs: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Summed difference in price over ``terms`` terms between two sources, each given as term numbers, counts and total."""
    short, long = sorted((ours, theirs), key=lambda side: len(side[0]))
    (nothing,), (nothing_too,) = prices(np.zeros(1, np.int64), short[2]), prices(np.zeros(1, np.int64), long[2])
    cheap, dear = prices(short[1], short[2]), prices(long[1], long[2])
    at = np.searchsorted(long[0], short[0])
    both = np.append(long[0], -1)[at] == short[0]
    only = np.ones(len(long[0]), bool)
    only[at[both]] = False
    shared = np.abs(cheap[both] - dear[at[both]]).sum()
    single = np.abs(cheap[~both] - nothing_too).sum() + np.abs(dear[only] - nothing).sum()
    absent = terms - len(short[0]) - int(only.sum())
    return int(shared + single) + absent * abs(int(nothing) - int(nothing_too))


def _compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """The divergence of one pair of sources over one block of terms."""
    sides = [(*(s[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in ("numbers", "times")), s["total"][0].as_py()) for s in (left, right)]
    terms = left["terms"][0].as_py()
    value = divergence(*sides, terms) if terms else 0
    return pa.table({"lang": [key[0].as_py()], "a": [key[1].as_py()], "b": [key[2].as_py()], "value": pa.array([value], pa.int64())})


def source_divergence(spark: SparkSession, documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` lists every other source of the language by how much its prices differ in
    all. Part ``term`` lists the ``top`` terms that a source uses more than its language does.
    """
    folder = new_run_dir(spark, "source_divergence")
    term_counts(documents).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sources = counts.filter("term IS NULL").select("lang", "source")

    terms = counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("documents").alias("documents"))
    terms.filter(F.col("documents") >= least_documents).drop("documents").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    block = F.pmod(F.xxhash64("term"), F.lit(-(-terms.count() // BLOCK) or 1)).cast("int")
    number = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))
    terms = terms.withColumn("block", block)
    counts.join(terms.withColumn("number", number), ["lang", "term"]).drop("documents").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_times").alias("lang_total"))
    totals = sources.join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    blocks = sources.select("lang").distinct().join(terms.groupBy("lang", "block").agg(F.count("*").alias("terms")), "lang", "left")
    arrays = kept.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("number", "times"))).alias("counts"))
    sides = totals.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left")
    total = F.coalesce("total", F.lit(0)) + SMOOTHING * F.coalesce("kept", F.lit(0))
    sides.select(
        "lang", "source", F.coalesce("block", F.lit(0)).alias("block"), total.alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
        F.col("counts.number").alias("numbers"), F.col("counts.times").alias("times"),
    ).write.parquet(f"{folder}/sides")

    def side(own: str, other: str) -> DataFrame:
        sides = spark.read.parquet(f"{folder}/sides").withColumnRenamed("source", own)
        return sides.join(sources.withColumnRenamed("source", other), "lang").filter("a < b")

    left, right = side("a", "b"), side("b", "a")
    keys = ["lang", "a", "b", "block"]
    priced = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare, "lang string, a string, b string, value long")
    pairs = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", F.inline(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])), "value")

    own, usual = _price("times", f"(total + {SMOOTHING} * kept)"), _price("lang_times", f"(lang_total + {SMOOTHING} * kept)")
    typical = kept.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value")).filter("value > 0")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    listed = [rows.withColumn("rank", place).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", typical))]
    return listed[0].unionAll(listed[1].filter(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
