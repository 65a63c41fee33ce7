"""Push rows to an external store from the executors, one writer per task.

Spark has no built-in sink for an arbitrary key-value service, so each task
opens its own client (made by ``make_writer`` on the executor), streams its
partition through it in Arrow batches and reports how many rows were written
and how many failed. A failed row never fails the task; the counts come back
as a DataFrame.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import new_run_dir

# Ship this module's code with each task, so executors need only PySpark and
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ItemWriter:
    """Client interface: ``put_many`` stores rows and returns how many failed."""

    def put_many(self, rows: pd.DataFrame) -> int:
        raise NotImplementedError

    def close(self) -> None:
        pass


class JsonLinesStore(ItemWriter):
    """A key-value store kept as JSON-lines files in a shared folder, on any
    filesystem that Arrow opens by its URI (``s3a:`` is read as ``s3:``).

    Each task attempt writes its own file, so a retried task never mixes its
    output with the failed attempt's; readers take the last write per key.
    Rows whose item text is not a JSON object are counted as failed.
    """

    def __init__(self, folder: str, key_cols: tuple[str, ...] = ("insight_name", "item_key"), item_col: str = "item"):
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        store, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder)))
        store.create_dir(root)
        self.path = f"{root}/part-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}.jsonl"
        self.out = store.open_output_stream(self.path)
        self.key_cols = key_cols
        self.item_col = item_col

    def put_many(self, rows: pd.DataFrame) -> int:
        failed = 0
        for rec in rows.to_dict("records"):
            try:
                item = json.loads(rec[self.item_col])
                if not isinstance(item, dict):
                    raise ValueError("item is not an object")
            except (TypeError, ValueError):
                failed += 1
                continue
            key = {c: rec[c] for c in self.key_cols}
            self.out.write((json.dumps({"key": key, "item": item}) + "\n").encode())
        return failed

    def close(self) -> None:
        self.out.close()


def write_partitions(df: DataFrame, make_writer: Callable[[], ItemWriter]) -> DataFrame:
    """Write every partition of ``df`` through its own writer.

    The rows are pushed once, by this call. The counts are written to the shared
    folder, and reading the result (one row per task: ``partition, written,
    failed``) pushes nothing again.
    """

    def push(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        writer = make_writer()
        written = failed = 0
        try:
            for batch in batches:
                bad = writer.put_many(batch)
                failed += bad
                written += len(batch) - bad
        finally:
            writer.close()
        yield pd.DataFrame({"partition": [part], "written": [written], "failed": [failed]})

    counts = f"{new_run_dir(df.sparkSession, 'write_partitions')}/counts"
    df.mapInPandas(push, "partition int, written long, failed long").write.parquet(counts)
    return df.sparkSession.read.parquet(counts).groupBy("partition").agg(F.sum("written").alias("written"), F.sum("failed").alias("failed"))
