"""Input tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections on the
    result are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its own name, so saved
    SELECT statements can refer to it."""
    out = {}
    for name in names:
        df = read_table(spark, tables_dir, name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


# The source tables a saved definition may read.
WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")
