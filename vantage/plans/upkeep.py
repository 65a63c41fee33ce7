"""Jobs that keep served tables sound: rebuilds, previews, audits, and runs looked at over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import session
from vantage.functions.sessions import COLUMNS, Sessions
from vantage.operators import definitions, export, graph, intervals, items, ledger, queries, schedule, store, tables, versions
from vantage.plans import jobs, saved
from vantage.sources import definitions as defsrc
from vantage.sources.tables import WAREHOUSE_TABLES, read_table, register_tables


def rebuild_insights(lines: DataFrame, events: DataFrame, target: str, out: str) -> None:
    """Replace all items of every insight that ``events`` announces export lines of, in the store ``target``.

    Lines that cannot be stored go to ``<out>/quarantine`` with their reason.
    """
    spark = lines.sparkSession
    classified = spark.read.orc(tables.write_version(export.classified_announced(lines, events), f"{out}/classified"))
    bad = classified.filter((F.col("outcome") != "parsed") | F.col("reason").isNotNull())
    tables.write_version(bad.select("input_file", "line_no", "insight_name", F.coalesce("reason", "outcome").alias("reason"), "line"), f"{out}/quarantine")
    latest = export.latest_items(classified).select("insight_name", "item_key", F.lit("export").alias("source"), "input_file", "line_no", F.col("line").alias("item"))
    store.replace_insights(latest, classified.select("insight_name"), target)


def rebuild_served_tables(spark: SparkSession, d: str) -> DataFrame:
    """The key-value store after rebuilding every exported insight from scratch, so that keys gone from its export are no longer served."""
    run = session.new_run_dir(spark, "rebuild_served_tables")
    served = jobs.load_served_items(spark, d).dropDuplicates(["insight_name", "item_key"])
    none = F.lit(None)
    kept = served.select("insight_name", "item_key", F.lit("kept").alias("source"), none.cast("string").alias("input_file"), none.cast("bigint").alias("line_no"), "item")
    store.replace_insights(kept, kept.select("insight_name"), f"{run}/store")
    rebuild_insights(jobs.load_export_lines(spark, d), jobs.load_events_table(spark, d), f"{run}/store", run)
    return store.read_items(spark, f"{run}/store")


def item_field_changes(spark: SparkSession, d: str) -> DataFrame:
    """Field by field, what loading the latest export would change in the key-value store."""
    return items.field_changes(jobs.load_served_items(spark, d), export.latest_items(jobs.classified_export_lines(spark, d)))


def served_type_audit(spark: SparkSession, d: str) -> DataFrame:
    """Stored items whose values their insight's published types cannot return, counted by column."""
    return items.type_audit(jobs.load_served_items(spark, d), jobs.serving_type_map(spark, d))


def lookup_run_state(spark: SparkSession, d: str) -> DataFrame:
    """For each lookup, whether its insight was being rebuilt at that moment, when the served copy may be incomplete."""
    asked = jobs.load_lookup_requests(spark, d).filter(F.col("method").startswith("get_"))
    asked = asked.select("request_id", F.expr("substring(method, 5)").alias("insight_name"), "requested_at")
    events = read_table(spark, d, "status_events").select("event_id", "insight", F.lower("action").alias("action"), "run_id", "event_time")
    events = events.filter(F.col("action").isin("started", "done")).withColumnRenamed("insight", "insight_name")
    found = intervals.latest_before(asked, events, "insight_name", "requested_at", "event_time", order=["event_id"])
    during = F.coalesce(F.col("latest.action") == "started", F.lit(False))
    return found.select("request_id", "insight_name", during.alias("during_run"), "latest.run_id", F.col("latest.event_time").alias("since"))


def overlapping_runs(spark: SparkSession, d: str) -> DataFrame:
    """Runs of a definition that overlapped a run of its upstream, and so may have read a half-built table."""
    runs = ledger.run_spans(read_table(spark, d, "status_events"))
    edges = jobs.definition_edges(spark, d).filter("name != upstream").select(F.col("name").alias("insight"), "upstream")
    pairs = intervals.overlapping(runs.join(edges, "insight"), runs.withColumnRenamed("insight", "upstream"), "upstream")
    return pairs.select(
        "left.insight", "left.run_id", "left.upstream", F.col("right.run_id").alias("upstream_run_id"),
        F.greatest("left.begin", "right.begin").alias("overlap_from"), F.least("left.end", "right.end").alias("overlap_until"),
    )


def due_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Definitions whose own schedule asks for a refresh now, even though nothing in them changed."""
    return schedule.due_definitions(jobs.active_configs(spark, d), read_table(spark, d, "completion_markers"))


def refresh_waves(spark: SparkSession, d: str) -> DataFrame:
    """The order in which the run list can run, and what those wait for that can never start."""
    markers = read_table(spark, d, "completion_markers")
    listed = ledger.execution_list(jobs.load_ledger(spark, d), jobs.normalized_configs(spark, d), markers)
    active, edges = jobs.active_definitions(spark, d).select("name"), jobs.definition_edges(spark, d)
    waves = graph.refresh_waves(listed.withColumnRenamed("insight", "name"), active, edges, ledger.completed_names(markers))
    return waves.withColumnRenamed("name", "insight")


def event_sessions(spark: SparkSession, d: str, pause: int = 6 * 3600) -> DataFrame:
    """Each user's events, split into sessions where they pause for more than ``pause`` seconds.

    The saved definition calls a table function, which is registered with it.
    """
    register_tables(spark, d, ["events"])
    spark.udtf.register("sessions", F.udtf(Sessions, returnType=COLUMNS))
    target = f"{session.new_run_dir(spark, 'event_sessions')}/results/event_sessions"
    tables.materialize_sql(spark, saved.saved_sql("event_sessions", pause=pause), saved.EVENT_SESSIONS_DDL, target)
    return tables.scan_table(spark, target, view="event_sessions")


def check_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Whether each active definition's SELECT resolves and returns as many columns as it declares, before a cycle runs any."""
    active = definitions.active_bundles(jobs.load_bundles(spark, d))
    sources = {name: read_table(spark, d, name).schema for name in WAREHOUSE_TABLES}
    return queries.check(active, definitions.ddl_columns(active), sources)


def dependency_audit(spark: SparkSession, d: str) -> DataFrame:
    """Results that a SELECT reads without declaring them, and so maybe too early, and those it awaits in vain."""
    reads = queries.tables_read(definitions.active_bundles(jobs.load_bundles(spark, d)))
    return queries.upstream_differences(reads, jobs.definition_edges(spark, d))


def remember_tables(found: dict[str, DataFrame], state: str) -> None:
    """Keep the fingerprint of each source table for the next pass."""
    tables.replace_table(versions.fingerprints(found), f"{state}/seen")


def source_changes(files: DataFrame, found: dict[str, DataFrame], state: str) -> DataFrame:
    """``name, changed_tables`` of each active definition that reads a source table which changed since the last pass.

    It may read the table itself or through other definitions. The result is stored before the new
    fingerprints are, so a pass that fails finds the same changes again.
    """
    spark = files.sparkSession
    now = spark.read.orc(tables.write_version(versions.fingerprints(found), f"{state}/now"))
    changed = versions.changed_tables(now, tables.read_table(spark, f"{state}/seen"))
    reads = queries.tables_read(definitions.active_bundles(defsrc.definition_bundles(files)))
    pairs = graph.readers(reads.select("name", F.explode("tables").alias("table")), changed)
    result = pairs.groupBy("name").agg(F.sort_array(F.collect_set("table")).alias("changed_tables"))
    stored = tables.write_version(result, f"{state}/to_refresh")
    tables.replace_table(now, f"{state}/seen")
    return spark.read.orc(stored)


def customer_orders(orders: DataFrame) -> DataFrame:
    """Number of orders, spend and latest order of each customer; an order without a price adds nothing to the spend."""
    price = F.coalesce(F.col("o_totalprice").cast("decimal(18,2)"), F.lit(0))
    return orders.filter("o_custkey IS NOT NULL").groupBy("o_custkey").agg(
        F.count("*").alias("orders"), F.sum(price).cast("decimal(18,2)").alias("spend"), F.max("o_orderdate").alias("last_order")
    )


def refresh_customer_orders(before: DataFrame, now: DataFrame, target: str) -> DataFrame:
    """Bring the stored ``customer_orders`` of ``before`` up to ``now``, computing only customers whose orders changed."""
    spark = now.sparkSession
    changes = versions.row_differences(now, before)
    refreshed = versions.refresh_groups(tables.read_table(spark, target), changes, now, "o_custkey", customer_orders)
    return spark.read.orc(tables.replace_table(refreshed, target))
