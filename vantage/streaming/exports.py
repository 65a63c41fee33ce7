"""Load export lines into the key-value table continuously as files arrive.

Each micro-batch joins its lines with the (static) load events, quarantines
short, malformed and rejected lines, and writes the winning line per
``(insight_name, item_key)`` within the batch. Winners from all batches merge
with the same ``max`` by ``(input_file, line_no)``, so a later line wins even
when it arrived in an earlier batch, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage import session
from vantage.operators import export
from vantage.streaming.common import batch_writer, read_batches, read_file_stream

WINNER_SCHEMA = "insight_name string, item_key string, input_file string, line_no bigint, line string"


def start_export_load_stream(spark: SparkSession, source: str, schema: StructType, events: DataFrame,
                             checkpoint: str, out: str, max_files: int | None = None) -> StreamingQuery:
    """Process every export-line file now in ``source``; winners go to
    ``out/winners`` and bad lines to ``out/quarantine``, one folder per batch."""
    lines = read_file_stream(spark, source, schema, max_files)
    classified = export.classified_announced(lines, events)
    write_winners = batch_writer(f"{out}/winners")
    write_bad = batch_writer(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.filter((F.col("outcome") != "parsed") | F.col("reason").isNotNull()).select(
                "input_file", "line_no", "insight_name", F.coalesce("reason", "outcome").alias("reason")
            )
            write_bad(bad, batch_id)
            write_winners(export.latest_items(batch), batch_id)
        finally:
            batch.unpersist()

    return (
        classified.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )


def _latest_compaction(spark: SparkSession, out: str) -> int | None:
    done = [int(n.split("=", 1)[1]) for n, is_dir in session.list_dir(spark, f"{out}/compacted")
            if is_dir and n.startswith("upto=") and session.exists(spark, f"{out}/compacted/{n}/_SUCCESS")]
    return max(done) if done else None


def current_winners(spark: SparkSession, out: str, through: int | None = None) -> DataFrame:
    """Winning line per (insight, key) over everything processed (or through
    batch ``through``): the newest compaction plus the batches after it."""
    schema = StructType.fromDDL(WINNER_SCHEMA)
    upto = _latest_compaction(spark, out)
    batches = read_batches(spark, f"{out}/winners", schema)
    if through is not None:
        batches = batches.filter(F.col("batch") <= through)
    if upto is None:
        return export.last_write_wins(batches.drop("batch"))
    base = spark.read.schema(schema).parquet(f"{out}/compacted/upto={upto}")
    newer = batches.filter(F.col("batch") > upto).drop("batch")
    return export.last_write_wins(base.unionByName(newer))


def compact_winners(spark: SparkSession, out: str) -> int | None:
    """Merge the winners of every processed batch into one folder,
    ``compacted/upto=<last batch>``, so reads stay bounded however long the
    stream runs. Earlier folders are left in place; returns the last batch
    covered."""
    batches = read_batches(spark, f"{out}/winners", StructType.fromDDL(WINNER_SCHEMA))
    upto = batches.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    path = f"{out}/compacted/upto={upto}"
    if not session.exists(spark, f"{path}/_SUCCESS"):
        # Only this compaction can have left files in its own folder.
        current_winners(spark, out, through=upto).write.mode("overwrite").parquet(path)
    return upto


def store_from_stream(spark: SparkSession, out: str, served: DataFrame) -> DataFrame:
    """The key-value table after all processed batches: the served items
    upserted with the merged winners."""
    return export.upsert_by_key(served, current_winners(spark, out))
