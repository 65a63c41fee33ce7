"""Result tables: materialise a SELECT into its declared schema and keep it as
versioned columnar files.

A table is a folder whose subfolders ``v<stamp>`` are complete versions.
Spark writes each version through its commit protocol, which leaves a
``_SUCCESS`` marker only once every task has committed; readers take the newest
committed version. A refresh therefore writes a new version first and switches
by committing it, so a failed refresh leaves the previous version readable and
no reader ever sees a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage import session
from vantage.functions.ddl import ddl_to_schema


def _version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    names = sorted(n for n, is_dir in session.list_dir(spark, target) if is_dir and n.startswith("v"))
    return [f"{target}/{n}" for n in names if session.exists(spark, f"{target}/{n}/_SUCCESS")]


def current_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def write_version(df: DataFrame, target: str, fmt: str = "orc") -> str:
    """Write ``df`` as a new version of ``target``; returns the version path."""
    path = f"{target}/{_version_name()}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def replace_table(df: DataFrame, target: str, fmt: str = "orc", drop: tuple[str, ...] = ()) -> str:
    """Full refresh: the new version becomes current once committed.

    No row of an earlier version is visible afterwards. ``drop`` lists version
    paths written earlier in the same run that are deleted after the switch.
    """
    spark = df.sparkSession
    path = write_version(df, target, fmt)
    for old in drop:
        if old != path:
            session.delete_path(spark, old)
    return path


def read_table(spark: SparkSession, target: str, fmt: str = "orc", schema: StructType | None = None) -> DataFrame:
    """Read the current version of a table whole."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {target}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def append_rows(df: DataFrame, target: str, fmt: str = "orc") -> str:
    """Append rows to the current version, binding columns by name.

    Appending adds files to the current version folder; earlier rows are not
    touched, repeats are kept.
    """
    spark = df.sparkSession
    path = current_version(spark, target)
    if path is None:
        return write_version(df, target, fmt)
    existing = spark.read.format(fmt).load(path)
    df.select(*existing.columns).write.mode("append").format(fmt).save(path)
    return path


def scan_table(spark: SparkSession, target: str, view: str | None = None, fmt: str = "orc") -> DataFrame:
    """``SELECT *`` of a stored table, optionally registered as a temporary view.

    Registering again under the same name replaces the earlier view.
    """
    df = read_table(spark, target, fmt)
    if view:
        df.createOrReplaceTempView(view)
    return df


def conform_schema(df: DataFrame, ddl: str | StructType) -> DataFrame:
    """Bind the outputs of a query to a declared column list by position.

    Names come only from the declaration; every value is cast to its declared
    type with ANSI casts, so a value that cannot be cast fails the job. A
    column-count mismatch raises before any work is done.
    """
    schema = ddl if isinstance(ddl, StructType) else ddl_to_schema(ddl)
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"query returns {len(df.columns)} columns but {len(schema.fields)} are declared"
        )
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(
        *[F.col(f"_c{i}").cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    )


def materialize_sql(spark: SparkSession, sql: str, ddl: str | StructType, target: str,
                    fmt: str = "orc", drop: tuple[str, ...] = ()) -> str:
    """Run a saved SELECT into its declared table; returns the new version path.

    One trailing semicolon is allowed, so texts saved for other SQL engines
    run unchanged.
    """
    text = sql.strip()
    if text.endswith(";"):
        text = text[:-1]
    df = conform_schema(spark.sql(text), ddl)
    return replace_table(df, target, fmt, drop)
