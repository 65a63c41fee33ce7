"""Fixity audit of web archives by Merkle trees.

Every record of an archive is hashed. The hashes of the records that begin in one
range of offsets are hashed together, neighbouring ranges are joined into wider
ones, and so on up to one root per archive. Two replicas are compared from the
roots down: only the ranges under a mismatch are looked at again, so an intact
archive costs one comparison.

A null content counts as its own value, unlike an empty one. Records that repeat
in the same place are hashed as often as they occur. Records without an archive
are audited as one archive of their own. Empty replicas report every
record of the other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.session import new_run_dir

#: Bytes of offsets under one leaf of the tree, and how many nodes one level joins into one.
RANGE = 1 << 18
FAN = 16


def warc_record(record_id: Column, url: Column, payload: Column) -> Column:
    """The bytes of one WARC resource record."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def place_records(records: DataFrame) -> DataFrame:
    """Lay the records of each ``archive`` out by ``record_id``; adds the ``start`` of each."""
    before = Window.partitionBy("archive").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("start", F.coalesce(F.sum(F.length("content")).over(before), F.lit(0)))


def _hashes(records: DataFrame) -> DataFrame:
    digest = F.coalesce(F.sha2("content", 256), F.lit("null"))
    return records.select("archive", F.col("start").cast("long"), F.col("record_id").cast("long"), F.length("content").alias("size"), digest.alias("digest"))


def _joined(nodes: DataFrame, place: Column) -> DataFrame:
    """Nodes of the next level: the ordered hashes of the nodes below, hashed together."""
    below = F.array_sort(F.collect_list(F.struct("node", "digest")))
    text = F.concat_ws(",", F.transform(below, lambda x: F.concat_ws(":", x["node"].cast("string"), x["digest"])))
    return nodes.withColumn("above", place).groupBy("archive", "above").agg(F.sha2(text, 256).alias("digest")).withColumnRenamed("above", "node")


def _under(rows: DataFrame, place: Column, suspects: DataFrame) -> DataFrame:
    """The rows whose ``place`` is a suspect node of their archive."""
    same = F.col("archive").eqNullSafe(F.col("bad_archive")) & (F.col("above") == F.col("bad_node"))
    return rows.withColumn("above", place).join(suspects, same, "left_semi").drop("above")


def audit(spark: SparkSession, original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``archive, start, record_id, content`` that differ between two replicas.

    Returns ``archive, start, record_id, fault, expected, found``; ``fault`` is
    ``altered``, ``missing`` (not in the replica) or ``added`` (only there).
    """
    folder = new_run_dir(spark, "fixity")
    sides = {}
    for name, records in (("original", original), ("replica", replica)):
        _hashes(records).write.parquet(f"{folder}/{name}/records")
        sides[name] = spark.read.parquet(f"{folder}/{name}/records")
    last = max(side.agg(F.max("start")).first()[0] or 0 for side in sides.values())
    height = 1
    while RANGE * FAN**height <= last:
        height += 1
    for name, records in sides.items():
        nodes = _joined(records.withColumnRenamed("start", "node"), F.expr(f"node div {RANGE}"))
        for level in range(height + 1):
            nodes.write.parquet(f"{folder}/{name}/level={level}")
            nodes = _joined(spark.read.parquet(f"{folder}/{name}/level={level}"), F.expr(f"node div {FAN}"))
    suspects = None
    for level in range(height, -1, -1):
        old, new = (spark.read.parquet(f"{folder}/{name}/level={level}") for name in ("original", "replica"))
        if suspects is not None:
            old, new = (_under(side, F.expr(f"node div {FAN}"), suspects) for side in (old, new))
        both = old.join(new, old["archive"].eqNullSafe(new["archive"]) & (old["node"] == new["node"]), "full").filter(~old["digest"].eqNullSafe(new["digest"]))
        suspects = both.select(F.coalesce(old["archive"], new["archive"]).alias("bad_archive"), F.coalesce(old["node"], new["node"]).alias("bad_node"))
    counts = []
    for name in ("original", "replica"):
        inside = _under(sides[name], F.expr(f"start div {RANGE}"), suspects)
        counts.append(inside.groupBy("archive", "start", "record_id").agg(F.concat_ws(",", F.sort_array(F.collect_list("digest"))).alias(name)))
    fault = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "added").otherwise("altered")
    old, new = counts
    same = [old[c].eqNullSafe(new[c]) for c in ("archive", "start", "record_id")]
    joined = old.join(new, same[0] & same[1] & same[2], "full").filter(~F.col("original").eqNullSafe(F.col("replica")))
    keys = [F.coalesce(old[c], new[c]).alias(c) for c in ("archive", "start", "record_id")]
    return joined.select(*keys, fault.alias("fault"), F.col("original").alias("expected"), F.col("replica").alias("found"))
