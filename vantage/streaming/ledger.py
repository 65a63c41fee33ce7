"""Keep the run ledger current from a stream of transition events.

Events may arrive late (hours or days after ``event_time``) or twice. The
ledger state is the closed form of the ordered fold (see
``vantage.operators.ledger``): per insight and run id, the last flag-setting
events by ``(event_time, event_id)`` and the run's first start. Spark keeps that
aggregate in its checkpointed state store, so a late event is placed by its
time, not its arrival, and a redelivered event changes no maximum and no
minimum. A state row has a fixed size however many runs an insight has. Each
micro-batch writes the updated runs' cumulative state to its batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.operators import ledger
from vantage.streaming.common import batch_writer, compact_latest, latest_per_key, read_file_stream


KEYS = ["insight", "run_id"]
LAST = ("pending_last", "processing_last", "last_event")


def _stream_summary(events: DataFrame) -> DataFrame:
    act = F.lower(F.col("action"))
    ev = events.withColumn("_act", act)
    a = F.col("_act")
    pos = [F.col("event_time"), F.col("event_id")]
    return ev.groupBy(*KEYS).agg(
        F.max(F.when(a.isin("changed", "started"), F.struct(*pos, (a == "changed").alias("value")))).alias("pending_last"),
        F.max(F.when(a.isin("started", "done"), F.struct(*pos, (a == "started").alias("value")))).alias("processing_last"),
        F.max(F.when(a.isin(*ledger.ACTIONS), F.struct(*pos, a.alias("value"), F.col("run_id")))).alias("last_event"),
        F.min(F.when((a == "started") & F.col("run_id").isNotNull(), F.struct(*pos))).alias("first"),
    )


def start_ledger_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str, out: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Process every event file now in ``source``; restartable from ``checkpoint``."""
    events = read_file_stream(spark, source, schema, max_files)
    return (
        _stream_summary(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(batch_writer(out))
        .start()
    )


def _summary_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], "insight string, action string, run_id string, "
                                      "event_time timestamp_ntz, event_id bigint")
    return _stream_summary(empty).schema


def compact_ledger_stream(spark: SparkSession, out: str) -> int | None:
    """Merge the stream's batch outputs into one folder; see ``compact_latest``."""
    return compact_latest(spark, out, KEYS, _summary_schema(spark))


def ledger_from_stream(spark: SparkSession, start_ledger: DataFrame, out: str) -> DataFrame:
    """The ledger after everything the stream has processed, applied to the
    comma-form starting ledger."""
    latest = latest_per_key(spark, out, KEYS, _summary_schema(spark))
    summary = latest.groupBy("insight").agg(*[F.max(name).alias(name) for name in LAST])
    runs = ledger.runs_in_order(latest.filter(F.col("first").isNotNull()).select(*KEYS, "first"))
    state = ledger.combine_state(ledger.typed_ledger(start_ledger), summary, runs)
    return state.drop("last_event")
