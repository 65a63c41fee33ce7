"""Shared pieces of the streaming jobs.

Every stream reads a folder of Parquet files, keeps its progress in a
checkpoint folder and writes each micro-batch's output to its own
``batch=<id>`` folder. A batch replayed after a restart overwrites the folder
of the same id, so it is harmless; results are read by merging all batch
folders, never by replacing earlier state with a partial batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage import session


def read_file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source``, oldest first; ``max_files`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``out/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch={batch_id}"
        if session.exists(batch.sparkSession, f"{path}/_SUCCESS"):
            return
        # Only a crashed attempt of this same batch can have left files here.
        batch.write.mode("overwrite").parquet(path)

    return write


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything it found."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All batch outputs, with the integer ``batch`` column; empty before the
    first batch."""
    if not any(n.startswith("batch=") for n, _ in session.list_dir(spark, out)):
        return spark.createDataFrame([], StructType(schema.fields).add("batch", "long"))
    return spark.read.parquet(out).withColumn("batch", F.col("batch").cast("long"))


def _compactions(spark: SparkSession, out: str) -> str:
    return f"{out}_compacted"


def _latest_compaction(spark: SparkSession, out: str) -> int | None:
    root = _compactions(spark, out)
    done = [int(n.split("=", 1)[1]) for n, is_dir in session.list_dir(spark, root)
            if is_dir and n.startswith("upto=") and session.exists(spark, f"{root}/{n}/_SUCCESS")]
    return max(done) if done else None


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: StructType,
                   through: int | None = None) -> DataFrame:
    """For batch outputs that carry each key's cumulative state: the row of
    each key from its latest batch (the newest compaction counts as its last
    batch). Columns are ``schema`` plus ``batch``."""
    batches = read_batches(spark, out, schema)
    if through is not None:
        batches = batches.filter(F.col("batch") <= through)
    upto = _latest_compaction(spark, out)
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{_compactions(spark, out)}/upto={upto}")
        batches = base.withColumn("batch", F.lit(upto).cast("long")).unionByName(
            batches.filter(F.col("batch") > upto)
        )
    values = [c for c in batches.columns if c not in keys]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_latest(spark: SparkSession, out: str, keys: list[str], schema: StructType) -> int | None:
    """Write each key's latest row over all processed batches to
    ``<out>_compacted/upto=<last batch>``; later reads start there. Earlier
    folders are left in place. Returns the last batch covered."""
    upto = read_batches(spark, out, schema).agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    path = f"{_compactions(spark, out)}/upto={upto}"
    if not session.exists(spark, f"{path}/_SUCCESS"):
        # Only this compaction can have left files in its own folder.
        latest_per_key(spark, out, keys, schema, through=upto).drop("batch").write.mode("overwrite").parquet(path)
    return upto
