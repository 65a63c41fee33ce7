"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token ids. ``run`` writes each
stage's result to the shared folder and reads it again, so a lost executor never
sends the work back to the start.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import byte_pairs, decontaminate, near_duplicates, repeated_text, toxicity
from vantage.session import new_run_dir

#: Bytes from which a passage that occurs elsewhere is removed: shorter than any 50 words of prose.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model fitted on the labels."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest ``doc_id``; rows without an id come last.

    Rows with the same id and text are one document, and so are rows without an id that have the same text.
    """
    keyed = docs.withColumn("_key", repeated_text.row_key(docs))
    unique = keyed.select(F.col("_key").alias("doc_id"), "text").dropDuplicates(["doc_id"])
    groups = near_duplicates.near_duplicates(spark, unique).select(F.col("doc_id").alias("_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = keyed.select("_key", "doc_id").distinct().join(groups, "_key").groupBy("component_id").agg(first.alias("first"))
    return keyed.dropDuplicates(["_key"]).join(kept.select("first._key"), "_key", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; one with nothing left goes.

    A character of which a part was cut goes as a whole. ``n_chars`` follows the text.
    """
    cut = repeated_text.without_repeats(spark, docs, REPEATED_BYTES)
    text = F.when(F.col("_cut.runs") > 0, F.regexp_replace(F.try_validate_utf8(F.make_valid_utf8(F.col("_cut.kept").cast("string"))), "�", "")).otherwise(F.col("text"))
    size = F.when(F.col("_cut.runs") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("text", text).filter("_cut.runs = 0 OR trim(text) != ''").withColumn("n_chars", size).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item. Each row is judged by its own text, whatever its id."""
    keyed = docs.withColumn("_key", repeated_text.row_key(docs))
    leaks = decontaminate.leaked_items(keyed.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, for the vocabulary in the folder ``TOKENIZER_DIR``.

    ``exact`` tells whether the ids decode to the very bytes of the text.
    """
    ranks = byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", byte_pairs.verified_ids(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.exact")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_copies", drop_benchmark_copies),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
