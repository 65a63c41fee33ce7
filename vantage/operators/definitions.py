"""Operators over definition bundles: configs, activity, fingerprints, declared
columns and serving types.

All take the bundle DataFrame ``name, config, query, ddl`` (binary contents)
and work row-wise on the JVM, so they scale with the number of definitions
without a shuffle except where grouping is the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions import config as cfg
from vantage.functions.ddl import ddl_lines, line_column_name, line_column_type, served_type


def with_config(bundles: DataFrame) -> DataFrame:
    """Add ``cfg`` (the parsed config as a Variant, null when unreadable)."""
    return bundles.withColumn("cfg", cfg.parse_json_object(cfg.config_text(F.col("config"))))


def normalized_configs(bundles: DataFrame, org_domain: str = cfg.ORG_EMAIL_DOMAIN,
                       default_email: str = cfg.DEFAULT_EMAIL) -> DataFrame:
    """One row per bundle whose config is readable, with typed fields."""
    b = with_config(bundles).filter(F.col("cfg").isNotNull())
    fields = cfg.normalized_fields(F.col("cfg"), org_domain, default_email)
    return b.select("name", *[c.alias(k) for k, c in fields.items()])


def active_definitions(bundles: DataFrame) -> DataFrame:
    """Bundles whose config is readable and not parked: ``name, run_code``."""
    b = with_config(bundles)
    return b.filter(cfg.is_active(F.col("cfg"))).select("name", cfg.field_text(F.col("cfg"), "run_code").alias("run_code"))


def active_bundles(bundles: DataFrame) -> DataFrame:
    """The full bundle rows of active definitions, with the parsed config."""
    return with_config(bundles).filter(cfg.is_active(F.col("cfg")))


def fingerprint(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' bytes concatenated with no separator."""
    return F.md5(F.concat(*parts))


def definition_fingerprints(bundles: DataFrame) -> DataFrame:
    """The current fingerprint snapshot: ``insight_name, version, csum`` of every
    active definition whose config has a string version."""
    b = active_bundles(bundles).filter(cfg.field_is_string(F.col("cfg"), "version"))
    return b.select(
        F.col("name").alias("insight_name"),
        cfg.field_text(F.col("cfg"), "version").alias("version"),
        fingerprint(F.col("config"), F.col("query"), F.col("ddl")).alias("csum"),
    )


def config_fallback_report(bundles: DataFrame, org_domain: str = cfg.ORG_EMAIL_DOMAIN) -> DataFrame:
    """Per bundle, which config fields were unreadable, missing or defaulted."""
    b = with_config(bundles)
    v = F.col("cfg")
    type_raw = cfg.field_text(v, "type")
    freq_raw = cfg.field_text(v, "frequency")
    storage_raw = cfg.field_text(v, "storage")
    email_raw = cfg.field_text(v, "email")
    storage = F.when(storage_raw.isin(*cfg.STORAGES), storage_raw).otherwise(F.lit(cfg.DEFAULT_STORAGE))
    checks = {
        "no_run_code": ~cfg.has_field(v, "run_code"),
        "no_version": ~cfg.has_field(v, "version"),
        "type_default": ~F.coalesce(F.lower(type_raw).isin(*cfg.TYPES), F.lit(False)),
        "frequency_default": ~F.coalesce(freq_raw.isin(*cfg.FREQUENCIES), F.lit(False)),
        "storage_default": ~F.coalesce(storage_raw.isin(*cfg.STORAGES), F.lit(False)),
        "email_default": ~F.coalesce(email_raw.endswith(org_domain), F.lit(False)),
        "key_missing": (storage == "dynamo") & cfg.field_text(v, "insight_key").isNull(),
        "regenerate_ignored": cfg.has_field(v, "regenerate") & ~cfg.has_field(v, "depends_on"),
    }
    readable = F.array(*[F.when(cond, F.lit(label)) for label, cond in checks.items()])
    problems = F.when(v.isNull(), F.array(F.lit("unreadable"))).otherwise(
        F.filter(readable, lambda x: x.isNotNull())
    )
    return b.select("name", problems.alias("problems")).filter(F.size("problems") > 0)


def ddl_columns(bundles: DataFrame) -> DataFrame:
    """Declared columns of each bundle: ``name, position, column_name, column_type``."""
    lines = ddl_lines(F.col("ddl").cast("string"))
    return bundles.select("name", F.posexplode(lines).alias("pos", "line")).select(
        "name",
        (F.col("pos") + 1).cast("int").alias("position"),
        line_column_name(F.col("line")).alias("column_name"),
        line_column_type(F.col("line")).alias("column_type"),
    )


def serving_type_map(bundles: DataFrame, configs: DataFrame | None = None) -> DataFrame:
    """Each declared column mapped to its served type; the key column (the
    config's ``insight_key``) gets a trailing ``!``."""
    configs = normalized_configs(bundles) if configs is None else configs
    cols = ddl_columns(bundles)
    keys = configs.select("name", "insight_key")
    st = served_type(F.col("column_type"))
    is_key = F.coalesce(F.col("column_name") == F.col("insight_key"), F.lit(False))
    return cols.join(keys, "name", "left").select(
        "name",
        "position",
        "column_name",
        F.when(is_key, F.concat(st, F.lit("!"))).otherwise(st).alias("served_type"),
    )


def type_definitions(types: DataFrame) -> DataFrame:
    """One serving type definition per definition, from ``serving_type_map``:
    ``type NAME { col: Type ... }`` with the columns in declared order. Columns
    without a served type are left out (``serving_schema_errors`` names them)."""
    fields = F.sort_array(
        F.collect_list(
            F.when(F.col("served_type").isNotNull(),
                   F.struct("position", F.concat_ws(": ", "column_name", "served_type").alias("field")))
        )
    )
    return types.groupBy("name").agg(fields.alias("fields")).select(
        "name",
        F.concat(F.lit("type "), F.col("name"), F.lit(" { "),
                 F.array_join(F.transform("fields", lambda x: x["field"]), " "), F.lit(" }")).alias("definition"),
    )


def serving_schema_errors(bundles: DataFrame) -> DataFrame:
    """Definitions whose declared schema cannot be served.

    ``unservable_type`` names the first column without a served type;
    ``key_not_declared`` names the key of a key-value definition that no
    declared column carries.
    """
    configs = normalized_configs(bundles)
    types = serving_type_map(bundles, configs)
    unservable = (
        types.filter(F.col("served_type").isNull())
        .groupBy("name")
        .agg(F.min_by("column_name", "position").alias("detail"))
        .select("name", F.lit("unservable_type").alias("problem"), "detail")
    )
    declared = ddl_columns(bundles).select("name", F.col("column_name").alias("insight_key")).distinct()
    dynamo = configs.filter(F.col("storage") == "dynamo").select("name", "insight_key")
    key_missing = dynamo.join(declared, ["name", "insight_key"], "left_anti").select(
        "name", F.lit("key_not_declared").alias("problem"), F.col("insight_key").alias("detail")
    )
    return unservable.unionByName(key_missing)


def duplicate_queries(bundles: DataFrame) -> DataFrame:
    """Groups of two or more active definitions with byte-identical query and
    declared columns: ``names`` (sorted) and ``group_size``."""
    act = active_bundles(bundles)
    return (
        act.groupBy("query", "ddl")
        .agg(F.sort_array(F.collect_list("name")).alias("names"), F.count("*").cast("int").alias("group_size"))
        .filter(F.col("group_size") >= 2)
        .select("names", "group_size")
    )
