"""Answer lookup requests arriving as a stream against the key-value table.

Every micro-batch is served like a table of requests, so the store is reduced
to the requested keys first. Answers go to the batch's own folder, which with
the checkpoint makes every request answered exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.operators import lookup
from vantage.streaming.common import batch_writer, read_file_stream


def start_lookup_stream(spark: SparkSession, source: str, schema: StructType, items: DataFrame,
                        checkpoint: str, out: str, max_files: int | None = None) -> StreamingQuery:
    """Answer every request file now in ``source`` into the sink ``out``."""
    requests = read_file_stream(spark, source, schema, max_files)
    write = batch_writer(out)

    def answer(batch: DataFrame, batch_id: int) -> None:
        write(lookup.serve_requests(batch, items).select("request_id", "status", "item"), batch_id)

    return requests.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(answer).start()


def answers_from_stream(spark: SparkSession, out: str) -> DataFrame:
    """The answers of all batches."""
    return spark.read.parquet(out).drop("batch")
