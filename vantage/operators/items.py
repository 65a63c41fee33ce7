"""Stored items looked at field by field: what a load would change, and whether values fit their served types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.functions.json_values import exact_fields, fits_type, json_text

KEYS = ["insight_name", "item_key"]


def field_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each top-level field that loading ``updates`` (``line`` by key) would change in ``stored`` (``item`` by key).

    ``change`` is added, removed or changed. Values compare as JSON values, not as text. A new key has an old item without fields.
    """
    old = stored.select(*KEYS, "item").dropDuplicates(KEYS)
    # A generator's output is computed once, however often the expressions below name it.
    both = updates.select(*KEYS, "line").join(old, KEYS, "left").filter("item IS NULL OR item != line")
    parsed = both.select(*KEYS, F.inline(F.array(F.struct(exact_fields(F.col("item")).alias("old"), exact_fields(F.col("line")).alias("new")))))
    none = F.array().cast("array<string>")
    names = F.array_union(*[F.coalesce(F.map_keys(side), none) for side in ("old", "new")])
    fields = parsed.select(*KEYS, "old", "new", F.explode(names).alias("field"))
    values = fields.select(*KEYS, "field", *[json_text(F.try_element_at(side, F.col("field"))).alias(f"{side}_value") for side in ("old", "new")])
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    differ = values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return differ.select(*KEYS, "field", change.alias("change"), "old_value", "new_value")


def type_audit(stored: DataFrame, types: DataFrame) -> DataFrame:
    """Per insight and served column: its items, how many lack the field, and how many hold a value that does not fit.

    ``types`` has ``name, position, column_name, served_type``. Each item meets all types of its
    insight as one array, so the items are read and parsed once. Text that is no JSON object lacks every field.
    """
    served = types.filter(F.col("served_type").isNotNull())
    columns = served.groupBy(F.col("name").alias("insight_name")).agg(F.collect_list(F.struct("position", "column_name", "served_type")).alias("columns"))
    items = stored.select(*KEYS, "item").dropDuplicates(KEYS).join(columns, "insight_name")
    parsed = items.select("insight_name", "columns", F.inline(F.array(F.struct(exact_fields(F.col("item")).alias("fields")))))
    cells = parsed.select("insight_name", "fields", F.inline("columns"))
    value = F.try_element_at("fields", F.col("column_name"))
    cells = cells.select("insight_name", "position", "column_name", "served_type", F.inline(F.array(F.struct(value.alias("value")))))
    absent = F.col("value").isNull() | F.is_variant_null("value")
    return cells.groupBy("insight_name", "position", "column_name", "served_type").agg(
        F.count("*").alias("items"),
        F.count_if(absent).alias("absent"),
        F.count_if(~absent & ~fits_type(F.col("value"), F.col("served_type"))).alias("misfit"),
    )
