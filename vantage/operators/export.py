"""Export result tables as key-bucketed gzip JSON lines and load them back
into a key-value table.

Export: the row count decides the number of key buckets; rows are
hash-partitioned on the key so all rows with one key land in one file.

Load: every export line is classified as short, malformed, rejected (with a
reason), superseded or stored. Parsing happens on the JVM: ``from_json`` into a
map of Variants keeps each field's JSON type, so a numeric key is told apart
from a string key, and bare NaN/Infinity are accepted as numbers and then
flagged. Repeated keys collapse to the last line written (by file, then line
number) with a map-side ``max`` aggregate, so a hot key never gathers all its
lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from vantage import session
from vantage.functions.config import allow_repeated_fields, sealed_array
from vantage.functions.ddl import WS_CLASS
from vantage.operators import tables

ROWS_PER_BUCKET = 50000
MIN_LINE_CHARS = 5
# Timestamps keep all six fraction digits through the export.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BLANK = rf"(?U)^{WS_CLASS}*$"


# ---------------------------------------------------------------- export --

def bucket_count(row_count: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return row_count // rows_per_bucket + 1


def bucket_plan(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row: ``row_count`` (repeats counted) and ``buckets``."""
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count", (F.floor(F.col("row_count") / rows_per_bucket) + 1).cast("int").alias("buckets")
    )


def export_bucketed_json(df: DataFrame, key: str, target: str, buckets: int | None = None,
                         previous: tuple[str, ...] = ()) -> str:
    """Write all rows as gzip JSON lines, hash-bucketed on ``key``.

    ``previous`` export versions (written earlier in the same run) are removed
    first. The bucket count comes from the row count unless given. Returns the
    folder of the new export.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = bucket_count(df.count())
    for old in previous:
        session.delete_path(spark, old)
    out = df.repartition(buckets, F.col(key))
    path = f"{target}/{tables._version_name()}"
    (
        out.write.mode("errorifexists")
        .option("compression", "gzip")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its declared schema plus ``file``, the export
    file holding each row."""
    df = (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    return df.select(F.col("_metadata.file_path").alias("file"), *schema.fieldNames())


def read_json_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Export files of one or more folders as ``input_file, line_no, line`` rows.

    A gzip file is read by one task, which also numbers its lines from 1.
    """
    text = spark.read.option("wholetext", "false").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("input_file"), F.col("value").alias("line"))
    return _number_lines(lines)


def _number_lines(lines: DataFrame) -> DataFrame:
    # A gzip text file is never split, so each file is one partition in read
    # order; the position within the partition is the line number.
    with_pos = lines.withColumn("_p", F.monotonically_increasing_id())
    first = with_pos.groupBy("input_file").agg(F.min("_p").alias("_first"))
    return with_pos.join(first, "input_file").select(
        "input_file", (F.col("_p") - F.col("_first") + 1).alias("line_no"), "line"
    )


# ------------------------------------------------------------------ load --

def announced_lines(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Export lines that a load event names, with the event's insight and key.

    An event names a bucket-relative file; lines of files with no event are
    not loaded, an event naming a missing file loads nothing, and repeated
    identical events load once.
    """
    ev = events.select(
        F.concat(F.lit("s3a://"), F.col("s3_bucket"), F.lit("/"), F.col("input_file")).alias("input_file"),
        "insight_name",
        "dynamo_key",
    ).distinct()
    return lines.join(ev, "input_file")


def parse_line(line: Column) -> Column:
    """Map of the line's top-level fields as Variants; null unless the line is
    one strict JSON object (double quotes only, bare NaN/Infinity allowed).
    """
    allow_repeated_fields()
    sealed, digest = sealed_array(line)
    values = F.from_json(sealed, "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    whole = (F.size(values) == 2) & F.map_contains_key(values[1], digest)
    return F.when(whole & ~has_odd_number(line), values[0])


# One JSON object and nothing else around it but JSON white space.
_ONE_OBJECT = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"


def line_outcome(line: Column, parsed: Column) -> Column:
    return (
        F.when(F.length(line) < MIN_LINE_CHARS, F.lit("short"))
        .when(parsed.isNull() | ~line.rlike(_ONE_OBJECT), F.lit("malformed"))
        .otherwise(F.lit("parsed"))
    )


def has_odd_number(line: Column) -> Column:
    """True when the JSON text spells an infinity in a way that JSON readers reject."""
    return F.regexp_replace(line, _STRING_LITERAL, '""').rlike(r"INF|\+Infinity")


def has_non_finite(line: Column) -> Column:
    """True when a number anywhere in the JSON text is NaN or infinite."""
    return F.regexp_replace(line, _STRING_LITERAL, '""').rlike("NaN|Infinity")


def _once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    Catalyst pushes filters below a projection by inlining its expressions, so
    a filter on the outcome of a JSON parse would parse every line again. A
    generator's outputs cannot be inlined, so the columns are produced by
    ``inline`` over a one-element array.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def classify_lines(lines: DataFrame, key_field: Column | None = None) -> DataFrame:
    """Add ``outcome`` (short, malformed, parsed); with ``key_field`` also
    ``item_key`` and ``reason`` (null for storable lines).

    Each line is parsed once. A repeated field keeps its last value, as JSON
    readers commonly do.
    """
    line = F.col("line")
    parsed = _once(lines, _m=F.when(F.length(line) >= MIN_LINE_CHARS, parse_line(line)))
    outcome = line_outcome(line, F.col("_m"))
    if key_field is None:
        return _once(parsed, outcome=outcome).drop("_m")
    entries = F.filter(F.map_entries(F.col("_m")), lambda e: e["key"] == key_field)
    kv = F.try_element_at(entries, F.lit(-1))["value"]
    key_text = F.call_function("try_variant_get", kv, F.lit("$"), F.lit("string"))
    reason = (
        F.when(F.size(entries) == 0, F.lit("missing_key"))
        .when(F.call_function("is_variant_null", kv), F.lit("null_key"))
        .when(F.call_function("schema_of_variant", kv) != "STRING", F.lit("key_not_string"))
        .when(key_text.rlike(_BLANK), F.lit("blank_key"))
        .when(has_non_finite(line), F.lit("not_decimal"))
    )
    keyed = _once(parsed, outcome=outcome, reason=F.when(outcome == "parsed", reason), _key=key_text)
    return keyed.withColumn(
        "item_key", F.when((F.col("outcome") == "parsed") & F.col("reason").isNull(), F.col("_key"))
    ).drop("_m", "_key")


def classified_announced(lines: DataFrame, events: DataFrame) -> DataFrame:
    return classify_lines(announced_lines(lines, events), F.col("dynamo_key"))


def key_rejects(classified: DataFrame) -> DataFrame:
    """Parsed lines that cannot be stored, with the first failing reason."""
    return classified.filter(F.col("reason").isNotNull()).select("input_file", "line_no", "insight_name", "reason")


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.filter((F.col("outcome") == "parsed") & F.col("reason").isNull()).select(
        "insight_name", "item_key", "input_file", "line_no", "line"
    )


def last_write_wins(accepted: DataFrame, keys: tuple[str, ...] = ("insight_name", "item_key"),
                    order: tuple[str, ...] = ("input_file", "line_no"), payload: tuple[str, ...] = ("line",)) -> DataFrame:
    """One row per key: the row that comes last by ``order`` (ties broken by
    the payload). The ``max`` over a struct combines map-side."""
    win = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_w")
    return accepted.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *payload)])


def latest_items(classified: DataFrame) -> DataFrame:
    return last_write_wins(accepted_lines(classified))


def upsert_by_key(base: DataFrame, updates: DataFrame, keys: tuple[str, ...] = ("insight_name", "item_key")) -> DataFrame:
    """A put replaces the whole item with that key; other keys stay.

    ``base`` is the store (``insight_name, item_key, item``, copies and further
    columns allowed, so the result of an earlier upsert is one too), ``updates``
    the winning export lines. Applying the same updates twice gives the same table.
    """
    stored = base.select(*keys, "item").dropDuplicates(list(keys))
    both = stored.join(updates.select(*keys, "input_file", "line_no", "line"), list(keys), "full_outer")
    source = F.when(F.col("line").isNotNull(), "export").otherwise("kept")
    return both.select(*keys, source.alias("source"), "input_file", "line_no", F.coalesce("line", "item").alias("item"))


def staleness(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Per insight: how many stored items the updates refresh, how many stay
    stale (no update for their key) with the oldest stale write, and how many
    updates add new keys."""
    keys = ["insight_name", "item_key"]
    stored = items.groupBy(*keys).agg(F.max("written_at").alias("written_at")).withColumn("_stored", F.lit(True))
    fresh = updates.select(*keys).withColumn("_update", F.lit(True))
    j = stored.join(fresh, keys, "full_outer")
    is_stored, is_update = F.col("_stored").isNotNull(), F.col("_update").isNotNull()
    return j.groupBy("insight_name").agg(
        F.count(F.when(is_stored, 1)).alias("served_items"),
        F.count(F.when(is_stored & is_update, 1)).alias("refreshed"),
        F.count(F.when(is_stored & ~is_update, 1)).alias("stale"),
        F.count(F.when(~is_stored & is_update, 1)).alias("new_items"),
        F.min(F.when(is_stored & ~is_update, F.col("written_at"))).alias("oldest_stale_write"),
    )


def delete_by_key(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``base`` whose key is not listed in ``keys``."""
    return base.join(keys.select(key).distinct(), key, "left_anti")


def quality_summary(classified: DataFrame, events: DataFrame) -> DataFrame:
    """Per announced insight: lines, short, malformed, rejected, superseded
    and stored; the counts add up to ``lines``.

    One pass over the lines: counts per (insight, item key), where every line
    that is not stored has a null key, then per insight. Both aggregations
    combine map-side.
    """
    per_key = classified.groupBy("insight_name", "item_key").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("outcome") == "short", 1)).alias("short"),
        F.count(F.when(F.col("outcome") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    counts = per_key.groupBy("insight_name").agg(
        F.sum("n").alias("lines"),
        F.sum("short").alias("short"),
        F.sum("malformed").alias("malformed"),
        F.sum("rejected").alias("rejected"),
        F.sum(F.when(F.col("item_key").isNotNull(), F.col("n"))).alias("_accepted"),
        F.count("item_key").alias("stored"),
    )
    names = events.select("insight_name").distinct()
    j = names.join(counts, "insight_name", "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return j.select(
        "insight_name",
        z("lines").alias("lines"),
        z("short").alias("short"),
        z("malformed").alias("malformed"),
        z("rejected").alias("rejected"),
        (z("_accepted") - z("stored")).alias("superseded"),
        z("stored").alias("stored"),
    )


def file_manifest(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Per export file on either side: line count, event count, key names."""
    files = lines.groupBy(F.col("input_file").alias("file")).agg(F.count("*").alias("lines"))
    ev = events.select(
        F.concat(F.lit("s3a://"), F.col("s3_bucket"), F.lit("/"), F.col("input_file")).alias("file"), "dynamo_key"
    ).groupBy("file").agg(F.count("*").alias("events"), F.sort_array(F.collect_set("dynamo_key")).alias("key_names"))
    j = files.join(ev, "file", "full_outer")
    return j.select(
        "file",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("events"), F.lit(0)).alias("events"),
        F.coalesce(F.col("key_names"), F.array().cast("array<string>")).alias("key_names"),
    )


def file_balance(lines: DataFrame) -> DataFrame:
    """Per insight (the folder name before ``_json/``): files, lines, and the
    smallest and largest line count of a file."""
    per_file = lines.groupBy("input_file").agg(F.count("*").alias("n")).withColumn(
        "insight_name", F.regexp_extract("input_file", r"([^/]*)_json/", 1)
    )
    return per_file.groupBy("insight_name").agg(
        F.count("*").alias("files"),
        F.sum("n").alias("lines"),
        F.min("n").alias("min_lines"),
        F.max("n").alias("max_lines"),
    )


def key_skew(classified: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most repeated item keys of each insight's accepted lines.

    The rank filter lets Spark keep a partial top list per task before the
    shuffle, so an insight with very many keys is not sorted in one task.
    """
    counts = accepted_lines(classified).groupBy("insight_name", "item_key").agg(F.count("*").alias("lines"))
    w = Window.partitionBy("insight_name").orderBy(F.col("lines").desc(), F.col("item_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("insight_name", "rank", "item_key", "lines")
