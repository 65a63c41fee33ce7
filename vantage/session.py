"""Shared folders and small filesystem helpers.

Jobs that write tables or streaming state put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared store every executor
can reach, so no job ever depends on a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A cluster session must name one. A local-mode session without one (a
    single machine, where every task sees the same disk) gets a fresh
    temporary folder, set on the session so later calls agree.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and every executor"
            )
        base = tempfile.mkdtemp(prefix="vantage-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    The name sorts by start time and carries a random suffix, so reruns and
    concurrent runs never share a folder.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/vantage/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_dir)`` of the entries directly inside ``path``; empty if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

