"""One job per corpus operation: each reads a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import (
    byte_pairs, decontaminate, language, near_duplicates, neighbours, quality, repeated_text, source_divergence, toxicity,
    url_reputation, vector_codes, weak_rules,
)
from vantage.llm.samples import fold

#: Explicit verdicts for parts of the web, ahead of any reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    documents, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_on(documents, _table(spark, folder, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    documents, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality.fit_on(documents, _table(spark, folder, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those with a known one."""
    documents, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    known = language.fit_on(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep or block the URL of every page."""
    pages = _table(spark, folder, "pages")
    return url_reputation.judge_urls(pages, url_reputation.host_reputation(url_reputation.page_outcomes(pages)), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep in each."""
    return near_duplicates.near_duplicates(spark, _table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes.

    ``n_in_short_passages`` counts the bytes in repeated passages of 200 bytes or more, of which the shorter ones stay.
    """
    cut = repeated_text.without_repeats(spark, _table(spark, folder, "documents").select("doc_id", "text"), shorter=200)
    counts = [F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.col("_cut.removed").alias("n_removed"), F.col("_cut.runs").alias("n_spans")]
    return cut.select("doc_id", *counts, F.sha2("_cut.kept", 256).alias("kept_sha256"), F.col("_shorter").alias("n_in_short_passages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold copies of benchmark items."""
    return decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.filter("vec_id % 50 = 0"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to.

    ``tokenizers`` is the folder of the rank file, by default that named in ``TOKENIZER_DIR``.
    """
    ranks = byte_pairs.read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    trip = byte_pairs.round_trip(F.col("text"), ranks)
    return _table(spark, folder, "documents").select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with what the code loses, alone and summed by label."""
    codes, books = vector_codes.vector_codes(spark, _table(spark, folder, "embeddings"))
    coded = vector_codes.with_label_error(codes).withColumn("codebooks_sha256", F.lit(vector_codes.codebooks_digest(books)))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words most typical of each."""
    return source_divergence.source_divergence(spark, _table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by quality rules that weigh each other, with the figures they rest on."""
    judged = weak_rules.judged_texts(spark, _table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
