"""Keyed reads against the key-value table: batch gets, routed requests with
a status, and hit rates.

A request names ``get_<insight>``, the key field, and ``arguments[key]``, the
wanted value. Requests join the store on ``(insight_name, item_key)``; Spark
picks a broadcast or a sort-merge join from the measured sizes, and adaptive
execution splits a partition swollen by one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METHOD_PREFIX = "get_"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``insight_name`` (null unless the method starts with ``get_``),
    ``has_key`` (the arguments carry the key field) and ``value``."""
    method = F.col("method")
    well_formed = method.startswith(METHOD_PREFIX)
    has_key = F.coalesce(F.map_contains_key(F.col("arguments"), F.col("key")), F.lit(False))
    return requests.select(
        "request_id",
        F.when(well_formed, F.substring(method, len(METHOD_PREFIX) + 1, 1 << 30)).alias("insight_name"),
        has_key.alias("has_key"),
        F.when(has_key, F.col("arguments")[F.col("key")]).alias("value"),
    )


def _asked(items: DataFrame, requests: DataFrame) -> DataFrame:
    """One item per requested ``(insight_name, value)``; other items are dropped before any shuffle of the store."""
    keys = ["insight_name", "value"]
    store = items.select("insight_name", F.col("item_key").alias("value"), "item")
    return store.join(requests.select(*keys), keys, "left_semi").dropDuplicates(keys)


def lookup_many(requests: DataFrame, items: DataFrame) -> DataFrame:
    """One answer per well-formed request with the key argument: ``found`` and
    the stored item text (null when not found)."""
    req = parse_requests(requests).filter(F.col("insight_name").isNotNull() & F.col("has_key"))
    store = _asked(items, req)
    j = req.join(store, ["insight_name", "value"], "left")
    return j.select("request_id", "insight_name", "value", F.col("item").isNotNull().alias("found"), "item")


def serve_requests(requests: DataFrame, items: DataFrame) -> DataFrame:
    """One answer per request: status 400 (bad method, unserved insight,
    missing key argument), 404 (no item) or 200 with the item text."""
    req = parse_requests(requests)
    served = items.select("insight_name").distinct().withColumn("_served", F.lit(True))
    store = _asked(items, req)
    j = req.join(served, "insight_name", "left").join(store, ["insight_name", "value"], "left")
    bad = F.col("insight_name").isNull() | F.col("_served").isNull() | ~F.col("has_key")
    status = F.when(bad, F.lit(400)).when(F.col("item").isNull(), F.lit(404)).otherwise(F.lit(200))
    return j.select("request_id", "insight_name", status.alias("status"), F.when(status == 200, F.col("item")).alias("item"))


def hit_rate(answers: DataFrame) -> DataFrame:
    """Per insight named by a ``get_`` method: requests, found, bad, hit rate."""
    a = answers.filter(F.col("insight_name").isNotNull())
    return a.groupBy("insight_name").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status") == 200, 1)).alias("found"),
        F.count(F.when(F.col("status") == 400, 1)).alias("bad"),
    ).withColumn("hit_rate", F.col("found") / F.col("requests"))
