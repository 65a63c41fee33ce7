"""Jobs over a folder of input tables, one per maintained query.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder, and returns a DataFrame. Jobs that store tables (results, the
vault, the ledger, exports) write them under a fresh run folder inside the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage import session
from vantage.operators import changes, definitions, export, graph, ledger, lookup, serving, sketches, tables, windows
from vantage.plans import saved
from vantage.sources import definitions as defsrc
from vantage.sources.tables import WAREHOUSE_TABLES, read_table, register_tables

ORDER_COLUMNS = ("k", "s", "i", "l", "f", "d", "m", "b", "a", "scores", "geo", "t")


def load_definition_files(spark: SparkSession, d: str) -> DataFrame:
    """The definition-folder listing of a tables folder (the ``load_*`` helpers
    read one input table each)."""
    return read_table(spark, d, "definition_files")


def load_bundles(spark: SparkSession, d: str) -> DataFrame:
    return defsrc.definition_bundles(load_definition_files(spark, d))


def current_fingerprints(spark: SparkSession, d: str) -> DataFrame:
    return definitions.definition_fingerprints(load_bundles(spark, d))


def load_vault(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "vault_fingerprints")


def active_configs(spark: SparkSession, d: str) -> DataFrame:
    b = load_bundles(spark, d)
    act = definitions.active_definitions(b).select("name")
    return definitions.normalized_configs(b).join(act, "name", "left_semi")


def definition_edges(spark: SparkSession, d: str) -> DataFrame:
    return graph.dependency_edges(active_configs(spark, d))


# ----------------------------------------------------------- definitions --

def definition_bundles(spark: SparkSession, d: str) -> DataFrame:
    """One row per complete definition folder with its three file contents."""
    return load_bundles(spark, d)


def incomplete_bundles(spark: SparkSession, d: str) -> DataFrame:
    """Definition folders missing a file or holding an empty one."""
    return defsrc.incomplete_bundles(load_definition_files(spark, d))


def active_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Complete definitions whose config is readable and not parked."""
    return definitions.active_definitions(load_bundles(spark, d))


def normalized_configs(spark: SparkSession, d: str) -> DataFrame:
    """Typed config fields of every complete definition with a readable config."""
    return definitions.normalized_configs(load_bundles(spark, d))


def config_fallback_report(spark: SparkSession, d: str) -> DataFrame:
    """Config fields that were unreadable, missing or replaced by defaults."""
    return definitions.config_fallback_report(load_bundles(spark, d))


def definition_fingerprints(spark: SparkSession, d: str) -> DataFrame:
    """The current fingerprint snapshot of active definitions."""
    return current_fingerprints(spark, d)


def ddl_columns(spark: SparkSession, d: str) -> DataFrame:
    """Declared columns of each definition, in order."""
    return definitions.ddl_columns(load_bundles(spark, d))


def serving_type_map(spark: SparkSession, d: str) -> DataFrame:
    """Served type of every declared column, the key marked non-null; one type
    definition per definition is published as a table."""
    types = definitions.serving_type_map(load_bundles(spark, d))
    run = session.new_run_dir(spark, "serving_type_map")
    tables.write_version(definitions.type_definitions(types), f"{run}/type_definitions")
    return types


def serving_schema_errors(spark: SparkSession, d: str) -> DataFrame:
    """Definitions whose declared schema cannot be served."""
    return definitions.serving_schema_errors(load_bundles(spark, d))


def duplicate_queries(spark: SparkSession, d: str) -> DataFrame:
    """Active definitions with byte-identical query and column list."""
    return definitions.duplicate_queries(load_bundles(spark, d))


# ------------------------------------------------------- change detection --

def changed_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Definitions new or edited since the stored vault snapshot."""
    return changes.changed_keys(current_fingerprints(spark, d), load_vault(spark, d))


def unchanged_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Current definitions whose fingerprint already appears in the vault."""
    return changes.unchanged_keys(current_fingerprints(spark, d), load_vault(spark, d))


def deleted_definitions(spark: SparkSession, d: str) -> DataFrame:
    """Vault names with no current fingerprint, with their stored row count."""
    return changes.deleted_keys(current_fingerprints(spark, d), load_vault(spark, d))


def _seed(df: DataFrame, target: str) -> str:
    """Copy an input table into a table of this run, so the run never writes
    to its inputs."""
    return tables.write_version(df, target)


def advance_vault(spark: SparkSession, d: str) -> DataFrame:
    """Store the changed set, then replace the vault with the current snapshot."""
    run = session.new_run_dir(spark, "advance_vault")
    vault, changed = f"{run}/vault", f"{run}/changes"
    first = _seed(load_vault(spark, d), vault)
    current = current_fingerprints(spark, d)
    changes.advance_snapshot(current, vault, changed, drop=(first,))
    return tables.read_table(spark, vault)


def append_fingerprint_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Append the current fingerprints to an existing snapshot table."""
    run = session.new_run_dir(spark, "append_fingerprint_snapshot")
    target = f"{run}/snapshot"
    _seed(load_vault(spark, d), target)
    tables.append_rows(current_fingerprints(spark, d), target)
    return tables.read_table(spark, target)


def compact_vault(spark: SparkSession, d: str) -> DataFrame:
    """Rewrite the vault without repeated rows, as a new version."""
    run = session.new_run_dir(spark, "compact_vault")
    vault = f"{run}/vault"
    first = _seed(load_vault(spark, d), vault)
    tables.replace_table(changes.compact_snapshot(tables.read_table(spark, vault)), vault, drop=(first,))
    return tables.read_table(spark, vault)


# ----------------------------------------------------------------- graph --

def dependency_edges(spark: SparkSession, d: str) -> DataFrame:
    """Dependency edges declared by active definitions."""
    return definition_edges(spark, d)


def missing_upstreams(spark: SparkSession, d: str) -> DataFrame:
    """Upstream names without an active definition."""
    return graph.missing_upstreams(definition_edges(spark, d))


def transitive_upstreams(spark: SparkSession, d: str) -> DataFrame:
    """Every definition's direct and indirect upstreams with path lengths."""
    return graph.transitive_upstreams(definition_edges(spark, d))


def dependency_levels(spark: SparkSession, d: str) -> DataFrame:
    """Run level of every active definition."""
    names = active_definitions(spark, d).select("name")
    return graph.dependency_levels(names, definition_edges(spark, d))


def dependency_cycles(spark: SparkSession, d: str) -> DataFrame:
    """Definitions on a dependency cycle, grouped."""
    return graph.dependency_cycles(definition_edges(spark, d))


def upstream_readiness(spark: SparkSession, d: str) -> DataFrame:
    """Whether all upstreams of each definition have completion markers."""
    names = active_definitions(spark, d).select("name")
    done = ledger.completed_names(read_table(spark, d, "completion_markers"))
    return graph.upstream_readiness(names, definition_edges(spark, d), done)


# ---------------------------------------------------------------- ledger --

def load_ledger(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "status_ledger")


def load_status_events(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "status_events")


def typed_ledger(spark: SparkSession, d: str) -> DataFrame:
    """Comma-list ledger as typed state per insight."""
    return ledger.typed_ledger(load_ledger(spark, d))


def pending_insights(spark: SparkSession, d: str) -> DataFrame:
    """Insights whose status marks them pending."""
    return ledger.pending_insights(load_ledger(spark, d))


def superseded_runs(spark: SparkSession, d: str) -> DataFrame:
    """Run ids recorded in each insight's status."""
    return ledger.superseded_runs(load_ledger(spark, d))


def ledger_after_events(spark: SparkSession, d: str) -> DataFrame:
    """Ledger state after applying the transition events."""
    return ledger.apply_transitions(load_ledger(spark, d), load_status_events(spark, d))


def clean_ledger_text(spark: SparkSession, d: str) -> DataFrame:
    """Ledger statuses rewritten as clean canonical text; replaces the ledger."""
    run = session.new_run_dir(spark, "clean_ledger_text")
    target = f"{run}/ledger"
    first = _seed(load_ledger(spark, d), target)
    cleaned = ledger.clean_ledger_text(tables.read_table(spark, target))
    tables.replace_table(cleaned, target, drop=(first,))
    return tables.read_table(spark, target)


def regeneration_additions(spark: SparkSession, d: str) -> DataFrame:
    """Upstreams added because a pending definition regenerates all."""
    return ledger.regeneration_additions(load_ledger(spark, d), normalized_configs(spark, d))


def orphan_ledger_entries(spark: SparkSession, d: str) -> DataFrame:
    """The ledger without items whose definition folder is gone; replaces it."""
    run = session.new_run_dir(spark, "orphan_ledger_entries")
    target = f"{run}/ledger"
    first = _seed(load_ledger(spark, d), target)
    folders = defsrc.folder_names(load_definition_files(spark, d)).withColumnRenamed("name", "insight")
    kept = tables.read_table(spark, target).join(folders, "insight", "left_semi")
    tables.replace_table(kept, target, drop=(first,))
    return tables.read_table(spark, target)


def run_durations(spark: SparkSession, d: str) -> DataFrame:
    """How long each run took, from its first start to its first finish."""
    return ledger.run_durations(load_status_events(spark, d))


def stuck_processing_runs(spark: SparkSession, d: str) -> DataFrame:
    """Runs started and not finished within 24 hours of the latest event."""
    return ledger.stuck_runs(load_status_events(spark, d), limit=_dt.timedelta(hours=24))


# ------------------------------------------------------- saved results --

def _materialize(spark: SparkSession, d: str, name: str, ddl: str, **params: object) -> DataFrame:
    register_tables(spark, d, WAREHOUSE_TABLES)
    run = session.new_run_dir(spark, name)
    target = f"{run}/{name}"
    tables.materialize_sql(spark, saved.saved_sql(name, **params), ddl, target)
    return tables.read_table(spark, target)


def revenue_by_nation(spark: SparkSession, d: str) -> DataFrame:
    """Order count and revenue by nation, materialised into its declared table."""
    return _materialize(spark, d, "revenue_by_nation", saved.REVENUE_BY_NATION_DDL)


def nation_revenue_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Revenue by region and nation with subtotals (grouping sets)."""
    return _materialize(spark, d, "nation_revenue_rollup", saved.NATION_REVENUE_ROLLUP_DDL)


def order_mix_cube(spark: SparkSession, d: str) -> DataFrame:
    """Orders and revenue by year, priority and segment, with every subtotal (cube)."""
    return _materialize(spark, d, "order_mix_cube", saved.ORDER_MIX_CUBE_DDL)


def lasting_supply_pairs(spark: SparkSession, d: str, year_a: int = 1999, year_b: int = 2000) -> DataFrame:
    """Customers and suppliers that traded in both years (set intersection)."""
    return _materialize(spark, d, "lasting_supply_pairs", saved.LASTING_SUPPLY_PAIRS_DDL, year_a=year_a, year_b=year_b)


def definition_change_history(spark: SparkSession, d: str) -> DataFrame:
    """Every fingerprint of each definition, with the first and last pass that saw it."""
    return changes.fingerprint_spans(read_table(spark, d, "fingerprint_history"))


def top_customers_per_segment(spark: SparkSession, d: str) -> DataFrame:
    """Top three customers by balance per market segment (ranking window)."""
    return _materialize(spark, d, "top_customers_per_segment", saved.TOP_CUSTOMERS_PER_SEGMENT_DDL)


def late_shipment_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of lines shipped over 90 days after the order, by priority."""
    return _materialize(spark, d, "late_shipment_share", saved.LATE_SHIPMENT_SHARE_DDL)


def customer_moving_spend(spark: SparkSession, d: str) -> DataFrame:
    """Moving average of each customer's last three order totals, orders sorted
    by date (undated last) then key, materialised into its declared table.

    The three-row frame runs on range-partitioned pieces, so a customer with a
    large share of all orders is spread over many tasks.
    """
    orders = read_table(spark, d, "orders")
    order = [F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey").asc()]
    spend = windows.running_mean(orders, "o_custkey", order, "o_totalprice", frame=3).select(
        "o_orderkey", "o_custkey", F.col("seq").alias("order_seq"), F.col("running_mean").alias("moving_avg")
    )
    target = f"{session.new_run_dir(spark, 'customer_moving_spend')}/customer_moving_spend"
    tables.replace_table(tables.conform_schema(spend, saved.CUSTOMER_MOVING_SPEND_DDL), target)
    return tables.read_table(spark, target)


def lapsed_customers(spark: SparkSession, d: str, year_a: int = 1999, year_b: int = 2000) -> DataFrame:
    """Customers who ordered in ``year_a`` but not in ``year_b`` (set difference)."""
    return _materialize(spark, d, "lapsed_customers", saved.LAPSED_CUSTOMERS_DDL, year_a=year_a, year_b=year_b)


def conform_orders_to_ddl(spark: SparkSession, d: str) -> DataFrame:
    """Orders bound by position to a declared column list and cast to it."""
    register_tables(spark, d, ("orders",))
    return tables.conform_schema(spark.sql(saved.saved_sql("conform_orders")), saved.CONFORM_ORDERS_DDL)


def replace_result_table(spark: SparkSession, d: str) -> DataFrame:
    """Refresh a result table in full: a new version replaces the old one."""
    register_tables(spark, d, WAREHOUSE_TABLES)
    run = session.new_run_dir(spark, "replace_result_table")
    target = f"{run}/revenue_by_nation"
    sql = saved.saved_sql("revenue_by_nation")
    earlier = tables.materialize_sql(spark, sql, saved.REVENUE_BY_NATION_DDL, target)
    tables.materialize_sql(spark, sql, saved.REVENUE_BY_NATION_DDL, target, drop=(earlier,))
    return tables.read_table(spark, target)


def scan_result_table(spark: SparkSession, d: str) -> DataFrame:
    """Read a stored result table whole and register it under its name."""
    register_tables(spark, d, WAREHOUSE_TABLES)
    run = session.new_run_dir(spark, "scan_result_table")
    target = f"{run}/revenue_by_nation"
    tables.materialize_sql(spark, saved.saved_sql("revenue_by_nation"), saved.REVENUE_BY_NATION_DDL, target)
    tables.scan_table(spark, target, view="revenue_by_nation")
    tables.scan_table(spark, target, view="revenue_by_nation")
    return spark.table("revenue_by_nation")


# ------------------------------------------------------ result serving --

def load_insight_rows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "insight_rows")


def serving_typed_rows(spark: SparkSession, d: str) -> DataFrame:
    """Result rows on serving types with null-key and 32-bit overflow flags."""
    return serving.project_serving_types(load_insight_rows(spark, d), "k")


def stringified_rows(spark: SparkSession, d: str) -> DataFrame:
    """Result rows as column-name-to-text maps."""
    return serving.stringify_rows(load_insight_rows(spark, d))


def exact_decimal_rows(spark: SparkSession, d: str) -> DataFrame:
    """Every floating value turned into the decimal of its shortest form."""
    return serving.exact_decimals(load_insight_rows(spark, d))


def lookup_first_row(spark: SparkSession, d: str, value: str = "UNASSIGNED") -> DataFrame:
    """The first result row whose key equals ``value``."""
    return serving.lookup_first(load_insight_rows(spark, d).select(*ORDER_COLUMNS), "k", value)


def approx_result_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and upper percentiles of the value column."""
    return sketches.approx_quantiles(load_insight_rows(spark, d), "d")


def approx_heavy_keys(spark: SparkSession, d: str) -> DataFrame:
    """Keys holding an outsized share of result rows."""
    return sketches.heavy_keys(load_insight_rows(spark, d), "k")


def export_bucket_plan(spark: SparkSession, d: str) -> DataFrame:
    """Row count and key bucket count of the result table's export."""
    return export.bucket_plan(load_insight_rows(spark, d))


def export_insight_json(spark: SparkSession, d: str) -> DataFrame:
    """Export the result table as key-bucketed gzip JSON lines and read it back."""
    rows = load_insight_rows(spark, d)
    run = session.new_run_dir(spark, "export_insight_json")
    target = f"{run}/insight_rows_json"
    previous = export.export_bucketed_json(rows, "k", target)
    path = export.export_bucketed_json(rows, "k", target, previous=(previous,))
    return export.read_export(spark, path, rows.schema)


# ---------------------------------------------------------- export load --

def load_export_lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "export_lines")


def load_events_table(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "load_events")


def classified_export_lines(spark: SparkSession, d: str) -> DataFrame:
    return export.classified_announced(load_export_lines(spark, d), load_events_table(spark, d))


def parsed_export_lines(spark: SparkSession, d: str) -> DataFrame:
    """Each export line classified as short, malformed or parsed."""
    return export.classify_lines(load_export_lines(spark, d)).select("input_file", "line_no", "outcome")


def export_key_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Parsed export lines that cannot be stored, with the reason."""
    return export.key_rejects(classified_export_lines(spark, d))


def latest_export_items(spark: SparkSession, d: str) -> DataFrame:
    """The last accepted line for each (insight, key)."""
    return export.latest_items(classified_export_lines(spark, d)).drop("line")


def upsert_served_items(spark: SparkSession, d: str) -> DataFrame:
    """The key-value table after upserting the latest export items."""
    run = session.new_run_dir(spark, "upsert_served_items")
    target = f"{run}/served_items"
    store = export.upsert_by_key(read_table(spark, d, "served_items"), export.latest_items(classified_export_lines(spark, d)))
    tables.write_version(store, target)
    return tables.read_table(spark, target)


def served_item_staleness(spark: SparkSession, d: str) -> DataFrame:
    """Per insight, how many stored items the latest export refreshes and how
    many stay stale, with the oldest stale write."""
    return export.staleness(load_served_items(spark, d), export.latest_items(classified_export_lines(spark, d)))


def load_quality_summary(spark: SparkSession, d: str) -> DataFrame:
    """How each insight's export lines fared in the load."""
    return export.quality_summary(classified_export_lines(spark, d), load_events_table(spark, d))


def export_file_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Export files against load requests, both ways."""
    return export.file_manifest(load_export_lines(spark, d), load_events_table(spark, d))


def export_file_balance(spark: SparkSession, d: str) -> DataFrame:
    """How evenly each export spreads its lines over files."""
    return export.file_balance(load_export_lines(spark, d))


def export_key_skew(spark: SparkSession, d: str) -> DataFrame:
    """The ten most repeated item keys of each export."""
    return export.key_skew(classified_export_lines(spark, d))


def approx_distinct_item_keys(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct item keys each export will store."""
    acc = export.accepted_lines(classified_export_lines(spark, d))
    return sketches.approx_distinct(acc, "insight_name", "item_key")


# ---------------------------------------------------------------- lookup --

def load_lookup_requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "lookup_requests")


def load_served_items(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "served_items")


def lookup_many_keys(spark: SparkSession, d: str) -> DataFrame:
    """Batch gets against the key-value table with a found flag."""
    return lookup.lookup_many(load_lookup_requests(spark, d), load_served_items(spark, d))


def serve_lookup_requests(spark: SparkSession, d: str) -> DataFrame:
    """Every lookup request answered with a status and the item."""
    return lookup.serve_requests(load_lookup_requests(spark, d), load_served_items(spark, d)).drop("insight_name")


def lookup_hit_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per served insight, how many lookups found an item."""
    return lookup.hit_rate(lookup.serve_requests(load_lookup_requests(spark, d), load_served_items(spark, d)))
