"""Definition folders: a listing of stored objects to one row per definition.

A definition ``N`` is a first-level folder ``<root>/N/`` holding ``config.json``,
``N.hql`` (a SELECT) and ``N.ddl`` (a declared column list). The root is the
prefix of each path up to and including its first ``/input/``. Deeper paths and
other files are ignored, and folders starting with ``_`` are never definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import session

CONFIG_FILE = "config.json"


def read_definition_files(spark: SparkSession, root: str) -> DataFrame:
    """List and read every object under a definition root on a filesystem.

    Returns the listing shape the other functions take:
    ``path, modified_at, length, content``. Spark's binary file source reads
    the objects in parallel; it skips empty files and folders starting with
    ``_``, which can never hold a runnable definition anyway. ``root``
    is the folder ``input``, one inside it, or the one that holds it; any other
    raises a ValueError.
    """
    if "/input/" not in f"{root}/" and not session.exists(spark, f"{root}/input"):
        raise ValueError(f"{root!r} neither is nor holds a folder named input")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            "path",
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "length",
            "content",
        )
    )


def with_folder_parts(files: DataFrame) -> DataFrame:
    """Add ``folder`` (first level under the root), ``file`` and ``depth``.

    ``depth`` is 2 for ``root/N/file``; a stray file directly under the root has
    depth 1 and objects in sub-folders have depth 3 or more.
    """
    rel = F.regexp_extract("path", r"^.*?/input/(.*)$", 1)
    parts = F.split(rel, "/")
    return (
        files.withColumn("_rel", rel)
        .filter(F.col("_rel") != "")
        .withColumn("depth", F.size(parts))
        .withColumn("folder", parts.getItem(0))
        .withColumn("file", F.when(F.col("depth") == 2, parts.getItem(1)))
        .drop("_rel")
    )


def file_kind(folder: F.Column, file: F.Column) -> F.Column:
    return (
        F.when(file == CONFIG_FILE, F.lit("config"))
        .when(file == F.concat(folder, F.lit(".hql")), F.lit("query"))
        .when(file == F.concat(folder, F.lit(".ddl")), F.lit("ddl"))
    )


def folder_files(files: DataFrame) -> DataFrame:
    """Per first-level folder: presence and content of its three files.

    One row per folder (``name``), with ``has_config``/``has_query``/``has_ddl``,
    the sizes, and the contents of the non-empty ones. Folders whose name
    starts with ``_`` are kept here, flagged by ``hidden``.
    """
    parts = with_folder_parts(files).filter(F.col("depth") >= 2)
    kind = file_kind(F.col("folder"), F.col("file"))
    parts = parts.withColumn("kind", kind)
    aggs = []
    for k in ("config", "query", "ddl"):
        is_k = F.col("kind") == k
        aggs += [
            F.max(is_k).alias(f"has_{k}"),
            F.max(F.when(is_k, F.col("length"))).alias(f"{k}_length"),
            F.max(F.when(is_k & (F.col("length") > 0), F.col("content"))).alias(k),
        ]
    return (
        parts.groupBy(F.col("folder").alias("name"))
        .agg(*aggs)
        .withColumn("hidden", F.col("name").startswith("_"))
    )


def definition_bundles(files: DataFrame) -> DataFrame:
    """One row per complete definition: ``name, config, query, ddl`` as the
    exact stored bytes. Folders missing a file, or with an empty one, give no row."""
    return (
        folder_files(files)
        .filter(~F.col("hidden"))
        .filter(F.col("config").isNotNull() & F.col("query").isNotNull() & F.col("ddl").isNotNull())
        .select("name", "config", "query", "ddl")
    )


def incomplete_bundles(files: DataFrame) -> DataFrame:
    """Folders that cannot run: ``missing`` lists absent files and ``empty``
    zero-length ones, in the order config.json, N.hql, N.ddl."""
    f = folder_files(files).filter(~F.col("hidden"))
    names = {
        "config": F.lit(CONFIG_FILE),
        "query": F.concat(F.col("name"), F.lit(".hql")),
        "ddl": F.concat(F.col("name"), F.lit(".ddl")),
    }
    missing = F.array(*[F.when(~F.coalesce(F.col(f"has_{k}"), F.lit(False)), v) for k, v in names.items()])
    empty = F.array(*[F.when(F.col(f"{k}_length") == 0, v) for k, v in names.items()])
    out = f.select(
        "name",
        F.filter(missing, lambda x: x.isNotNull()).alias("missing"),
        F.filter(empty, lambda x: x.isNotNull()).alias("empty"),
    )
    return out.filter((F.size("missing") > 0) | (F.size("empty") > 0))


def folder_names(files: DataFrame) -> DataFrame:
    """Every first-level folder name under the root, complete or not."""
    return with_folder_parts(files).filter(F.col("depth") >= 2).select(F.col("folder").alias("name")).distinct()
