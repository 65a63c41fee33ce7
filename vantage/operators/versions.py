"""Versions of a table compared as multisets, by rows or by a fingerprint, and results kept up with them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegralType, StringType, StructField, TimestampNTZType, TimestampType,
)

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

#: Types that Spark hashes by value, besides integers and decimals.
PLAIN_TYPES = (BinaryType(), BooleanType(), DateType(), DoubleType(), FloatType(), StringType(), TimestampNTZType(), TimestampType())


def row_differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """``change, copies`` and the columns of every distinct row that the versions hold in different numbers.

    ``change`` is added where ``new`` holds more copies, else removed. Each row counts as 1 or -1
    and equal rows are summed, so repeated rows count and one shuffle, combined map-side, does it.
    Nulls equal nulls and NaN equals NaN. Columns of map type are not supported.
    """
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.select(new.columns).withColumn("_sign", F.lit(-1)))
    sums = signed.groupBy(*new.columns).agg(F.sum("_sign").alias("_more")).filter("_more != 0")
    change = F.when(F.col("_more") > 0, "added").otherwise("removed")
    return sums.select(change.alias("change"), F.abs("_more").alias("copies"), *new.columns)


def _hashed(field: StructField) -> list[Column]:
    """What tells a column's values apart in a row's hash, whatever width its integers are stored in.

    A hash skips nulls at any depth, so whether the value is null comes first, and nested values are hashed as their text.
    """
    value = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, IntegralType):
        return [value.isNull(), value.cast("bigint")]
    if isinstance(field.dataType, DecimalType) or field.dataType in PLAIN_TYPES:
        return [value.isNull(), value]
    exact = {"ignoreNullFields": "false", "timestampFormat": f"{MICROSECONDS}XXX", "timestampNTZFormat": MICROSECONDS}
    return [F.to_json(F.struct(value), exact)]


def fingerprint(rows: DataFrame) -> DataFrame:
    """One row, ``rows, low, high``, that is equal for tables with the same rows in any order.

    Each row is hashed twice and the hashes are summed, so copies count, and the fingerprints
    of a table's parts add up to its own: after an append only the new part is read.
    """
    cells = [F.lit(",".join(rows.columns)), *[cell for field in rows.schema for cell in _hashed(field)]]
    hashes = [F.xxhash64(*cells).cast("decimal(38,0)"), F.xxhash64(F.lit(1), *cells).cast("decimal(38,0)")]
    return rows.select(*[h.alias(n) for h, n in zip(hashes, ("low", "high"), strict=True)]).agg(
        F.count("*").alias("rows"), *[F.coalesce(F.sum(n), F.lit(0)).cast("decimal(38,0)").alias(n) for n in ("low", "high")]
    )


def fingerprints(found: dict[str, DataFrame]) -> DataFrame:
    """The fingerprint of each table, with its name as ``table``."""
    return reduce(DataFrame.unionByName, [fingerprint(rows).withColumn("table", F.lit(name)) for name, rows in found.items()])


def changed_tables(now: DataFrame, before: DataFrame) -> DataFrame:
    """``table`` of every fingerprint in ``now`` that ``before`` lacks; a table that is new and empty did not change."""
    new = now.join(before, ["table", "rows", "low", "high"], "left_anti")
    return new.join(before.select("table", F.lit(True).alias("seen")), "table", "left").filter("seen OR rows > 0").select("table")


def refresh_groups(stored: DataFrame, changes: DataFrame, source: DataFrame, key: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A grouped result brought up to date: only groups that ``changes`` touches are computed again.

    ``summarise`` computes the result of some of the ``source`` rows, one row per ``key``.
    ``refreshed`` tells the new groups from those kept as stored. Touched groups without rows
    go, and rows without a key belong to no group.
    """
    touched = changes.filter(F.col(key).isNotNull()).select(key).distinct()
    fresh = summarise(source.join(touched, key, "left_semi")).withColumn("refreshed", F.lit(True))
    return stored.join(touched, key, "left_anti").withColumn("refreshed", F.lit(False)).unionByName(fresh)
