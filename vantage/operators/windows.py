"""Running windows over a per-key order that stay balanced when one key holds
a large share of the rows.

A window partitioned by the key sorts each key's rows in one task. Here the
rows are range-partitioned on ``(key, *order)`` instead, so one key's rows
spread over many partitions, and each partition works on its pieces alone:

1. Each (partition, key) piece numbers its rows locally.
2. A piece's offset within its key is the sum of the sizes of the key's
   earlier pieces; the piece-size table has one row per piece.
3. A frame reaching back across a piece boundary takes the preceding values
   from the tails of earlier pieces (their last ``frame - 1`` rows) with a
   small equi-join on (key, global position).

Every step is a built-in operator; the largest task holds one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage import session


def running_mean(df: DataFrame, key: str, order: Sequence[Column], value: str, frame: int = 3,
                 partitions: int | None = None) -> DataFrame:
    """Add ``seq`` (1-based position within the key by ``order``) and
    ``running_mean`` (mean of the non-null ``value`` over this row and up to
    ``frame - 1`` rows before it in that order). A null key is its own key.

    ``order`` must give a total order within each key. The numbered pieces are
    written once with a reliable checkpoint: range boundaries come from a
    sample, so every later step must read the same cut.
    """
    session.shared_dir(df.sparkSession)
    back = frame - 1
    # Without a number, adaptive execution fits the partitions to the data.
    number = [partitions] if partitions else []
    ranged = df.repartitionByRange(*number, F.col(key), *order).withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(piece)).checkpoint(eager=True)

    def same_piece(left: DataFrame, right: DataFrame) -> Column:
        return left[key].eqNullSafe(right["_k"]) & (left["_pid"] == right["_p"])

    sizes = local.groupBy(key, "_pid").agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).select(
        F.col(key).alias("_k"), F.col("_pid").alias("_p"), "_offset", "_size"
    )
    placed = (
        local.join(offsets, same_piece(local, offsets))
        .drop("_k", "_p")
        .withColumn("seq", (F.col("_offset") + F.col("_local")).cast("int"))
    )

    # Values the first rows of a piece need from earlier pieces of its key.
    tails = placed.filter(F.col("_local") > F.col("_size") - back).select(
        F.col(key).alias("_k"), F.col("seq").alias("_want"), F.col(value).alias("_ctx")
    )
    wanted = F.sequence(F.greatest(F.col("_offset") - back + 1, F.lit(1)), F.col("_offset"))
    heads = offsets.filter(F.col("_offset") > 0).select("_k", "_p", F.explode(wanted).alias("_want"))
    context = (
        heads.join(tails.withColumnRenamed("_k", "_tk"),
                   heads["_k"].eqNullSafe(F.col("_tk")) & (heads["_want"] == tails["_want"]))
        .groupBy("_k", "_p")
        .agg(F.map_from_entries(F.collect_list(F.struct(heads["_want"], F.col("_ctx")))).alias("_prev"))
    )
    with_ctx = placed.join(context, same_piece(placed, context), "left").drop("_k", "_p")

    vals = [F.col(value)]
    for k in range(1, back + 1):
        earlier = F.when(F.col("_local") > k, F.lag(value, k).over(piece)).otherwise(
            F.try_element_at(F.col("_prev"), (F.col("seq") - k).cast("int"))
        )
        vals.append(F.when(F.col("seq") - k >= 1, earlier))
    total = F.lit(0.0)
    count = F.lit(0)
    for v in vals:
        total = total + F.coalesce(v.cast("double"), F.lit(0.0))
        count = count + F.when(v.isNotNull(), 1).otherwise(0)
    mean = F.when(count > 0, total / count)
    return with_ctx.withColumn("running_mean", mean).drop("_pid", "_local", "_offset", "_size", "_prev")
