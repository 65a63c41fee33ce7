"""Detect new and edited definitions continuously as definition files arrive.

The three files of a definition may arrive in different micro-batches, so
Spark's checkpointed state keeps, per first-level folder, the latest version
of each of its files. Every batch fingerprints the folders it touched and
writes ``(name, version, csum)`` (null when the folder cannot run yet) to its
batch folder; the current fingerprint of a name is the one from its latest
batch, and the changes are those current fingerprints the starting vault does
not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.functions import config as cfg
from vantage.operators import changes
from vantage.operators.definitions import fingerprint
from vantage.sources.definitions import file_kind, with_folder_parts
from vantage.streaming.common import batch_writer, compact_latest, latest_per_key, read_file_stream

FINGERPRINT_SCHEMA = "name string, version string, csum string"


def _folder_state(files: DataFrame) -> DataFrame:
    parts = with_folder_parts(files).filter((F.col("depth") == 2) & ~F.col("folder").startswith("_"))
    parts = parts.withColumn("kind", file_kind(F.col("folder"), F.col("file")))
    aggs = []
    for k in ("config", "query", "ddl"):
        is_k = F.col("kind") == k
        aggs.append(
            F.max_by(F.when(is_k, F.struct("length", "content")), F.when(is_k, F.col("modified_at"))).alias(k)
        )
    return parts.filter(F.col("kind").isNotNull()).groupBy(F.col("folder").alias("name")).agg(*aggs)


def _fingerprint_rows(folders: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for k in ("config", "query", "ddl"):
        complete = complete & F.coalesce(F.col(f"{k}.length") > 0, F.lit(False))
    v = cfg.parse_json_object(cfg.config_text(F.col("config.content")))
    runnable = complete & cfg.is_active(v) & cfg.field_is_string(v, "version")
    return folders.select(
        "name",
        F.when(runnable, cfg.field_text(v, "version")).alias("version"),
        F.when(runnable, fingerprint(F.col("config.content"), F.col("query.content"), F.col("ddl.content"))).alias("csum"),
    )


def start_definition_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, out: str,
                            max_files: int | None = None) -> StreamingQuery:
    """Process every definition-listing file now in ``source``."""
    files = read_file_stream(spark, source, schema, max_files)

    write_out = batch_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_out(_fingerprint_rows(batch), batch_id)

    return (
        _folder_state(files)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )


def compact_definition_stream(spark: SparkSession, out: str) -> int | None:
    """Merge the stream's batch outputs into one folder; see ``compact_latest``."""
    return compact_latest(spark, out, ["name"], StructType.fromDDL(FINGERPRINT_SCHEMA))


def current_fingerprints(spark: SparkSession, out: str) -> DataFrame:
    """The latest fingerprint of every runnable name seen by the stream."""
    latest = latest_per_key(spark, out, ["name"], StructType.fromDDL(FINGERPRINT_SCHEMA))
    return latest.filter(F.col("csum").isNotNull()).select(
        F.col("name").alias("insight_name"), "version", "csum"
    )


def changes_from_stream(spark: SparkSession, out: str, vault: DataFrame) -> DataFrame:
    """Names whose current fingerprint the starting vault does not hold."""
    return changes.changed_keys(current_fingerprints(spark, out), vault)
