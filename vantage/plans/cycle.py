"""Multi-step jobs of the scheduled cycle: detect changes, build the run list,
materialise ready definitions, export and load key-value ones, close runs.

Each step writes its state as a new table version before the next step reads
it, so a job stopped at any point can be rerun: earlier versions are never
modified, and an uncommitted version is invisible to readers.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vantage import session
from vantage.functions.ddl import ddl_to_schema
from vantage.operators import changes, definitions, export, graph, ledger, sinks, tables
from vantage.plans import jobs, saved
from vantage.sources import definitions as defsrc
from vantage.sources.tables import WAREHOUSE_TABLES, read_table, register_tables


# --------------------------------------------------------- change pass --

def run_change_pass(spark: SparkSession, files: DataFrame, state: str) -> DataFrame:
    """One change-detection pass over definition files against the vault and
    ledger tables under ``state``; returns the typed ledger after the pass.

    Order of writes: current snapshot, changed set, ledger, then the vault.
    If anything before the vault switch fails, the vault is untouched and a
    rerun finds the same changes.
    """
    current_path = tables.write_version(definitions.definition_fingerprints(defsrc.definition_bundles(files)),
                                        f"{state}/current")
    current = spark.read.orc(current_path)
    vault = tables.read_table(spark, f"{state}/vault")
    changed_path = tables.write_version(changes.changed_keys(current, vault), f"{state}/changes")
    changed = spark.read.orc(changed_path)
    typed = tables.read_table(spark, f"{state}/ledger")
    tables.replace_table(ledger.mark_pending(typed, changed.select("insight_name")), f"{state}/ledger")
    tables.replace_table(current, f"{state}/vault")
    return tables.read_table(spark, f"{state}/ledger")


def _seed_state(spark: SparkSession, d: str, state: str) -> None:
    tables.write_version(jobs.load_vault(spark, d), f"{state}/vault")
    tables.write_version(ledger.typed_ledger(jobs.load_ledger(spark, d)), f"{state}/ledger")


def change_detection_pass(spark: SparkSession, d: str) -> DataFrame:
    """Fingerprint definitions, diff against the vault, mark changed ones
    pending and promote the snapshot; returns the ledger after the pass."""
    state = f"{session.new_run_dir(spark, 'change_detection_pass')}/state"
    _seed_state(spark, d, state)
    return run_change_pass(spark, jobs.load_definition_files(spark, d), state)


# ------------------------------------------------------- execution list --

def run_execution_list(spark: SparkSession, configs: DataFrame, status: DataFrame, markers_table: str,
                       ledger_table: str, out: str) -> DataFrame:
    """Build the run list from a comma-form ledger, mark added upstreams
    pending, clear the listed names' completion markers, and write the list."""
    markers = tables.read_table(spark, markers_table)
    listed = ledger.execution_list(status, configs, markers)
    list_path = tables.write_version(listed, out)
    listed = spark.read.orc(list_path)
    added = listed.filter(F.col("reason") == "regenerate").select("insight")
    typed = tables.read_table(spark, ledger_table)
    tables.replace_table(ledger.mark_pending(typed, added), ledger_table)
    tables.replace_table(ledger.clear_markers(markers, listed.select("insight")), markers_table)
    return listed


def build_execution_list(spark: SparkSession, d: str) -> DataFrame:
    """Pending definitions plus regeneration upstreams, with whether each had
    a completion marker; marks additions pending and clears their markers."""
    run = session.new_run_dir(spark, "build_execution_list")
    status = jobs.load_ledger(spark, d)
    tables.write_version(read_table(spark, d, "completion_markers"), f"{run}/markers")
    tables.write_version(ledger.typed_ledger(status), f"{run}/ledger")
    return run_execution_list(spark, jobs.normalized_configs(spark, d), status, f"{run}/markers",
                              f"{run}/ledger", f"{run}/execution_list")


def clear_completion_markers(spark: SparkSession, d: str) -> DataFrame:
    """The completion-marker listing after deleting the markers of every
    definition on the execution list."""
    run = session.new_run_dir(spark, "clear_completion_markers")
    status = jobs.load_ledger(spark, d)
    tables.write_version(read_table(spark, d, "completion_markers"), f"{run}/markers")
    tables.write_version(ledger.typed_ledger(status), f"{run}/ledger")
    run_execution_list(spark, jobs.normalized_configs(spark, d), status, f"{run}/markers",
                       f"{run}/ledger", f"{run}/execution_list")
    return tables.read_table(spark, f"{run}/markers")


# --------------------------------------------------------- finish runs --

def markers_root(markers: DataFrame) -> str | None:
    """The folder holding ``notifications/`` in a marker listing."""
    row = markers.select(ledger.marker_root(F.col("path")).alias("root")).filter(F.col("root").isNotNull()).agg(
        F.min("root")
    ).first()
    return row[0] if row else None


def finish_insight_runs(spark: SparkSession, d: str) -> DataFrame:
    """Insights whose last event is ``done``: write their completion markers
    and the ledger with processing cleared, for every storage kind.

    Markers go where the listed ones lie, or under this run's folder if there are none.
    """
    run = session.new_run_dir(spark, "finish_insight_runs")
    markers = read_table(spark, d, "completion_markers")
    root = markers_root(markers) or f"{run}/"
    finished_path = tables.write_version(
        ledger.finished_runs(jobs.load_ledger(spark, d), jobs.load_status_events(spark, d), root), f"{run}/finished"
    )
    finished = spark.read.orc(finished_path)
    new_markers = finished.select(
        F.col("marker").alias("path"), F.col("finished_at").alias("written_at"), F.lit(0).cast("bigint").alias("size")
    )
    listing = markers.join(new_markers.select("path"), "path", "left_anti").unionByName(new_markers)
    tables.write_version(listing, f"{run}/markers")
    tables.write_version(jobs.ledger_after_events(spark, d), f"{run}/ledger")
    return finished


# --------------------------------------------------------------- loads --

def run_load(spark: SparkSession, lines: DataFrame, events: DataFrame, items_table: str, out: str) -> DataFrame:
    """Load announced export lines into the key-value table ``items_table``.

    Short, malformed and rejected lines go to ``<out>/quarantine`` with their
    reason; per-insight loaded and failed counts go to ``<out>/report``; the
    new store is a new version of ``items_table``. Returns the store.
    """
    classified = export.classified_announced(lines, events)
    return load_classified(spark, classified, events.select("insight_name"), items_table, out)


def load_classified(spark: SparkSession, classified: DataFrame, names: DataFrame, items_table: str,
                    out: str) -> DataFrame:
    """The load steps over already classified lines (see ``run_load``)."""
    classified = spark.read.orc(tables.write_version(classified, f"{out}/classified"))
    bad = classified.filter((F.col("outcome") != "parsed") | F.col("reason").isNotNull()).select(
        "input_file", "line_no", "insight_name", F.coalesce("reason", "outcome").alias("reason"), "line"
    )
    tables.write_version(bad, f"{out}/quarantine")
    report = export.quality_summary(classified, names).select(
        "insight_name",
        F.col("stored").alias("loaded"),
        (F.col("short") + F.col("malformed") + F.col("rejected")).alias("failed"),
    )
    tables.write_version(report, f"{out}/report")
    base = tables.read_table(spark, items_table)
    store = export.upsert_by_key(base, export.latest_items(classified))
    tables.replace_table(store, items_table)
    return tables.read_table(spark, items_table)


def load_insight_items(spark: SparkSession, d: str) -> DataFrame:
    """Load every announced export file into the key-value table with
    validated keys and last-write-wins, quarantining bad lines."""
    run = session.new_run_dir(spark, "load_insight_items")
    items = f"{run}/served_items"
    tables.write_version(jobs.load_served_items(spark, d).select("insight_name", "item_key", "item"), items)
    return run_load(spark, jobs.load_export_lines(spark, d), jobs.load_events_table(spark, d), items, run)


def write_items_external(spark: SparkSession, d: str) -> DataFrame:
    """Push the latest export items to an external key-value store, one
    client per partition; returns written and failed counts per partition."""
    run = session.new_run_dir(spark, "write_items_external")
    folder = f"{run}/store"
    items = export.latest_items(jobs.classified_export_lines(spark, d)).select(
        "insight_name", "item_key", F.col("line").alias("item")
    )
    store = sinks.JsonLinesStore
    return sinks.write_partitions(items, lambda: store(folder))


# ------------------------------------------------------- materialise --

def _ready_to_run(files: DataFrame, status: DataFrame, markers: DataFrame, chained: bool = False) -> DataFrame:
    """Pending definitions whose upstreams are complete, and those upstreams, whose results they read.

    With ``chained``, an upstream that is itself pending and can run counts too, so a chain of changed definitions runs whole.
    """
    bundles = defsrc.definition_bundles(files)
    act = definitions.active_definitions(bundles).select("name")
    configs = definitions.normalized_configs(bundles).join(act, "name", "left_semi")
    edges = graph.dependency_edges(configs)
    levels = graph.dependency_levels(act, edges)
    pending, complete = ledger.pending_insights(status).withColumnRenamed("insight", "name"), ledger.completed_names(markers)
    if chained:
        ready = graph.refresh_waves(pending, act, edges, complete).filter("wave IS NOT NULL").select("name")
    else:
        ready = graph.upstream_readiness(act, edges, complete).filter("ready").select("name")
    wanted = pending.join(ready, "name", "left_semi")
    upstreams = graph.transitive_upstreams(edges).join(wanted, "name", "left_semi").select(F.col("upstream").alias("name"))
    return (
        bundles.join(configs.select("name", "storage", "insight_key", "depends_on"), "name")
        .join(wanted.join(act, "name", "left_semi").unionByName(upstreams).distinct(), "name", "left_semi")
        .join(levels, "name")
        .filter(F.col("level").isNotNull())
        .select("name", F.col("query").cast("string").alias("query"), F.col("ddl").cast("string").alias("ddl"),
                "storage", "insight_key", "depends_on", "level")
    )


# Definitions of one dependency level that are materialised at the same time.
PARALLEL_DEFINITIONS = 4

# The largest table, in bytes, that a definition's joins may copy to every task.
BROADCAST_LIMIT = 64 * 1024


@contextmanager
def _small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Let joins broadcast only very small tables for a while.

    A broadcast table passes through the driver once per join. Over many definitions that would
    be the number of definitions times the table, so larger tables are joined by a shuffle.
    """
    key = "spark.sql.autoBroadcastJoinThreshold"
    before, limit = spark.conf.get(key), spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    spark.conf.set(key, min(limit, BROADCAST_LIMIT))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run_one(spark: SparkSession, r: Row, out: str, export_kv: bool, results: str) -> tuple[dict, tuple[str, str, str] | None]:
    entry = {"name": r["name"], "level": r["level"], "storage": r["storage"], "status": "materialized",
             "rows": None, "exported_files": None, "error": None}
    exported = None
    try:
        if r["name"] in WAREHOUSE_TABLES:
            raise ValueError(f"{r['name']} is the name of a source table")
        for upstream in set(r["depends_on"]) - {None, r["name"], *WAREHOUSE_TABLES}:
            if session.exists(spark, f"{results}/{upstream}"):
                tables.scan_table(spark, f"{results}/{upstream}", view=upstream)
        target = f"{results}/{r['name']}"
        tables.materialize_sql(spark, r["query"], ddl_to_schema(r["ddl"]), target)
        result = tables.scan_table(spark, target, view=r["name"])
        entry["rows"] = result.count()
        if r["storage"] == "dynamo" and export_kv:
            key = r["insight_key"]
            if key not in result.columns:
                raise ValueError(f"key column {key!r} is not declared")
            exp = export.export_bucketed_json(result, key, f"{out}/exports/{r['name']}_json")
            entry["exported_files"] = len([n for n, _ in session.list_dir(spark, exp) if n.startswith("part-")])
            exported = (r["name"], key, exp)
    except Exception as exc:
        entry["status"] = "failed"
        entry["error"] = f"{type(exc).__name__}: {exc}"
    return entry, exported


def _exported_lines(spark: SparkSession, exports: list[tuple[str, str, str]]) -> DataFrame:
    """All lines of the exports ``(name, key, folder)``, read at once, with ``insight_name`` and ``dynamo_key``.

    The plan stays the same size however many exports there are. Each export's version folder has a name of its own.
    """
    keys = [(name, key, folder.rpartition("/")[2]) for name, key, folder in exports]
    known = spark.createDataFrame(keys, "insight_name string, dynamo_key string, _version string")
    lines = export.read_json_lines(spark, [folder for _, _, folder in exports])
    return lines.withColumn("_version", F.element_at(F.split("input_file", "/"), -2)).join(F.broadcast(known), "_version").drop("_version")


def run_definitions(spark: SparkSession, definitions: DataFrame, out: str, items_table: str | None = None,
                    results: str | None = None) -> list[dict]:
    """Materialise each definition's SELECT into ``<results>/<name>``, level by
    level; export those stored as key-value and load them all at once.

    ``definitions`` has ``name, query, ddl, storage, insight_key, depends_on,
    level``. It is written once, and the texts of one level are fetched at a time.

    ``results`` is ``<out>/results`` unless a lasting folder is given. A
    definition reads its upstreams by name from there, whether this run or an
    earlier one stored them. Definitions of one level run
    as concurrent Spark jobs. A failing definition is reported and does not
    stop the others, but those that depend on it are left waiting. The loop runs over definitions, not rows: each SELECT is
    a distributed Spark job. All exported lines then go through one load, so
    the key-value table is upserted once, by one job.
    """
    plan = spark.read.orc(tables.write_version(definitions, f"{out}/plan"))
    report, exported, unbuilt = [], [], set()

    def run(definition: Row) -> tuple[dict, tuple[str, str, str] | None]:
        if missing := sorted(unbuilt.intersection(definition["depends_on"])):
            entry = {name: definition[name] for name in ("name", "level", "storage")}
            return entry | {"status": "waiting", "rows": None, "exported_files": None, "error": f"not built: {', '.join(missing)}"}, None
        return _run_one(spark, definition, out, items_table is not None, results or f"{out}/results")

    with _small_broadcasts(spark), ThreadPoolExecutor(max_workers=PARALLEL_DEFINITIONS) as pool:
        for (level,) in plan.select("level").distinct().orderBy("level").collect():
            outcomes = list(pool.map(run, plan.filter(F.col("level") == level).orderBy("name").collect()))
            report += [entry for entry, _ in outcomes]
            exported += [written for _, written in outcomes if written]
            unbuilt |= {entry["name"] for entry, _ in outcomes if entry["status"] != "materialized"}
    if exported and items_table is not None:
        lines = _exported_lines(spark, exported)
        classified = export.classify_lines(lines, F.col("dynamo_key"))
        load_classified(spark, classified, lines.select("insight_name").distinct(), items_table, f"{out}/load")
    return report


DEFINITION_SCHEMA = "name string, query string, ddl string, storage string, insight_key string, depends_on array<string>"


def run_chain(spark: SparkSession, definitions: DataFrame, out: str) -> DataFrame:
    """Build definitions (``DEFINITION_SCHEMA``) that all changed at once, upstreams first, whatever their order.

    Results are stored under ``<out>/results`` and a completion marker for each
    built one is listed in ``<out>/markers``. Returns one report row per
    definition; one whose upstream is on a cycle, or was not built, is waiting.
    """
    edges = definitions.select("name", F.explode("depends_on").alias("upstream")).distinct()
    levels = graph.dependency_levels(definitions, edges.withColumn("upstream_defined", F.lit(True)))
    placed = definitions.join(levels, "name")
    report = run_definitions(spark, placed.filter("level IS NOT NULL"), out)
    stuck = placed.filter("level IS NULL").select("name", "level", "storage", F.lit("waiting").alias("status"))
    outcome = spark.createDataFrame(report, REPORT_SCHEMA).unionByName(stuck, allowMissingColumns=True)
    built = outcome.filter("status = 'materialized'").select("name")
    marker = F.concat(F.lit(f"{out}/notifications/"), "name", F.lit("/_SUCCESS"))
    tables.write_version(built.select(marker.alias("path"), F.localtimestamp().alias("written_at"), F.lit(0).cast("bigint").alias("size")), f"{out}/markers")
    return outcome


REPORT_SCHEMA = "name string, level int, storage string, status string, rows bigint, exported_files bigint, error string"


def materialize_ready_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Run every pending, ready definition's SELECT into its declared table,
    exporting and loading the key-value ones; one report row per definition."""
    run = session.new_run_dir(spark, "materialize_ready_definitions")
    register_tables(spark, d, WAREHOUSE_TABLES)
    items = f"{run}/served_items"
    tables.write_version(jobs.load_served_items(spark, d).select("insight_name", "item_key", "item"), items)
    todo = _ready_to_run(jobs.load_definition_files(spark, d), jobs.load_ledger(spark, d), read_table(spark, d, "completion_markers"))
    report = run_definitions(spark, todo, run, items)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def build_on_stored_results(spark: SparkSession, d: str) -> DataFrame:
    """Spend by market segment, built in two runs: the second reads the first one's stored result by name."""
    run = session.new_run_dir(spark, "build_on_stored_results")
    register_tables(spark, d, ("orders", "customer"))
    steps = (("customer_spend", saved.CUSTOMER_SPEND_DDL, []), ("segment_spend", saved.SEGMENT_SPEND_DDL, ["customer_spend"]))
    for name, ddl, upstreams in steps:
        definition = spark.createDataFrame([(name, saved.saved_sql(name), ddl, "s3", None, upstreams, 0)], f"{DEFINITION_SCHEMA}, level int")
        (outcome,) = run_definitions(spark, definition, f"{run}/{name}", results=f"{run}/results")
        if outcome["error"]:
            raise RuntimeError(outcome["error"])
        spark.catalog.dropTempView(name)
    return tables.read_table(spark, f"{run}/results/segment_spend")


def full_refresh_cycle(spark: SparkSession, d: str) -> DataFrame:
    """One scheduled cycle end to end: loading the export files announced
    since the last one, change detection, run list, materialisation, export
    and load, and closing the runs.

    Returns one row per definition on the run list with its outcome. Runs
    that materialised get a started and a done transition (with a fresh run
    id) and a completion marker; failed ones, and those waiting for them, stay
    pending. A chain of changed definitions is built whole, upstreams first.
    """
    run = session.new_run_dir(spark, "full_refresh_cycle")
    state = f"{run}/state"
    register_tables(spark, d, WAREHOUSE_TABLES)
    files = jobs.load_definition_files(spark, d)
    _seed_state(spark, d, state)
    markers_table = f"{state}/markers"
    tables.write_version(read_table(spark, d, "completion_markers"), markers_table)
    items = f"{state}/served_items"
    tables.write_version(jobs.load_served_items(spark, d).select("insight_name", "item_key", "item"), items)

    run_load(spark, jobs.load_export_lines(spark, d), jobs.load_events_table(spark, d), items, f"{run}/announced")

    typed = run_change_pass(spark, files, state)
    status = typed.select("insight", F.when(F.col("pending"), F.lit("PENDING")).alias("status"))
    configs = definitions.normalized_configs(defsrc.definition_bundles(files))
    listed = run_execution_list(spark, configs, status, markers_table, f"{state}/ledger", f"{run}/execution_list")

    pending_now = tables.read_table(spark, f"{state}/ledger").filter("pending").select(
        "insight", F.lit("PENDING").alias("status")
    )
    todo = _ready_to_run(files, pending_now, tables.read_table(spark, markers_table), chained=True)
    report = run_definitions(spark, todo, run, items)
    outcome = spark.createDataFrame(report, REPORT_SCHEMA)

    done = outcome.filter(F.col("status") == "materialized").select(F.col("name").alias("insight"))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    run_id = f"run_{uuid.uuid4().hex[:12]}"
    transitions = done.select(
        "insight",
        F.lit(run_id).alias("run_id"),
        F.explode(F.array(
            F.struct(F.lit("started").alias("action"), F.lit(1).cast("bigint").alias("event_id")),
            F.struct(F.lit("done").alias("action"), F.lit(2).cast("bigint").alias("event_id")),
        )).alias("e"),
    ).select("insight", "run_id", "e.action", "e.event_id", F.lit(now).cast("timestamp_ntz").alias("event_time"))
    typed_now = tables.read_table(spark, f"{state}/ledger")
    closed = ledger.combine_state(
        typed_now, ledger.event_summary(transitions), ledger.runs_in_order(ledger.first_started_runs(transitions))
    ).drop("last_event")
    tables.replace_table(closed, f"{state}/ledger")
    markers = tables.read_table(spark, markers_table)
    root = markers_root(markers) or f"{run}/"
    new_markers = done.select(
        F.concat(F.lit(root), F.lit("notifications/"), F.col("insight"), F.lit("/_SUCCESS")).alias("path"),
        F.lit(now).cast("timestamp_ntz").alias("written_at"),
        F.lit(0).cast("bigint").alias("size"),
    )
    tables.replace_table(markers.join(new_markers.select("path"), "path", "left_anti").unionByName(new_markers),
                         markers_table)
    return listed.join(outcome.withColumnRenamed("name", "insight"), "insight", "left").select(
        "insight", "reason", "had_marker", F.coalesce("status", F.lit("not_ready")).alias("status"),
        "level", "storage", "rows", "exported_files", "error",
    )
