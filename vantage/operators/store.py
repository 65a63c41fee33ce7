"""A key-value store whose insights can be replaced one by one, in one step.

Items are written in batches that are never changed. A small table, ``live``, says which
batch holds each insight's current items. Rebuilding some insights writes their items as a
new batch and then a new version of ``live``; committing that version is the switch. Items
of other insights are neither read nor rewritten, and readers see either all of the rebuild
or none. ``compact`` gathers the live items of all batches in a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import tables


def replace_insights(items: DataFrame, names: DataFrame, store: str) -> None:
    """Give each insight in ``names`` exactly the rows it has in ``items``, which may be none.

    ``names`` has one column, ``insight_name``. The store is created by the first call.
    """
    spark = items.sparkSession
    wanted = names.select("insight_name").distinct()
    own = items.join(wanted, "insight_name", "left_semi").sortWithinPartitions("insight_name")
    batch = tables.write_version(own, f"{store}/items").rsplit("/", 1)[1]
    live = wanted.withColumn("batch", F.lit(batch))
    if tables.current_version(spark, f"{store}/live"):
        live = live.unionByName(tables.read_table(spark, f"{store}/live").join(wanted, "insight_name", "left_anti"))
    tables.replace_table(live.coalesce(1), f"{store}/live")


def read_items(spark: SparkSession, store: str) -> DataFrame:
    """The current items of every insight."""
    live = tables.read_table(spark, f"{store}/live")
    batches = [r.batch for r in live.select("batch").distinct().collect()]
    items = spark.read.orc([f"{store}/items/{batch}" for batch in batches])
    held = items.withColumn("batch", F.element_at(F.split("_metadata.file_path", "/"), -2))
    return held.join(live, ["insight_name", "batch"], "left_semi").drop("batch")


def compact(spark: SparkSession, store: str) -> None:
    """Write all current items as one batch, so that reads no longer pass over replaced ones."""
    names = tables.read_table(spark, f"{store}/live").select("insight_name")
    replace_insights(read_items(spark, store), names, store)
