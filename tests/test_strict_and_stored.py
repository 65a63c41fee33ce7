"""Cases with results written by hand: strict JSON, ledger rows, exact texts and stored results."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vantage.functions import config
from vantage.operators import export, ledger, serving, sketches
from vantage.plans import cycle
from vantage.sources.tables import WAREHOUSE_TABLES


def test_export_lines_hold_one_strict_object(spark):
    # Deliberately damaged lines, made up for this test.
    cases = {
        '{"k":"a"}{"k":"b"}': "malformed", '{"k":"a"} junk }': "malformed", '{"k":"a","x":-INF}': "malformed",
        '{"k":"a","o":{"x":1,"x":2}}': "parsed", '{"k":"a","x":NaN}': "parsed", '{"k":"INF +Infinity"}': "parsed",
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "input_file string, line_no long, line string")
    assert {r.line: r.outcome for r in export.classify_lines(lines).collect()} == cases


def test_configs_follow_the_same_rule(spark):
    texts = ['{"run_code":"a","x":{"y":1,"y":2}}', '{"run_code":"a"} {}', "[1]", '{"version":1.0}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", config.parse_json_object(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == dict(zip(texts, [True, False, False, True], strict=True))


def test_an_insight_with_only_unknown_actions_keeps_its_row(spark):
    now = dt.datetime(2026, 3, 1)
    events = spark.createDataFrame([(1, "a", "paused", None, now)], "event_id long, insight string, action string, run_id string, event_time timestamp_ntz")
    empty = spark.createDataFrame([], "insight string, status string")
    assert [tuple(r) for r in ledger.apply_transitions(empty, events).collect()] == [("a", False, False, [])]


def test_run_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        start, end = dt.datetime(2026, 3, 29, 1), dt.datetime(2026, 3, 30, 4, 0, 0, 500000)
        rows = [(1, "a", "started", "r", start), (2, "a", "done", "r", end), (3, "b", "started", "s", start)]
        events = spark.createDataFrame(rows, "event_id long, insight string, action string, run_id string, event_time timestamp_ntz")
        assert {r.run_id: r.seconds for r in ledger.run_durations(events).collect()} == {"r": 97_200.5, "s": None}
        assert [r.insight for r in ledger.stuck_runs(events).collect()] == ["b"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_row_texts_are_shortest_and_keep_null_members(spark):
    row = spark.sql("SELECT CAST(pow(2, -44) AS DOUBLE) AS d, named_struct('lat', CAST(NULL AS DOUBLE), 'lon', 1.5D) AS geo")
    values = serving.stringify_rows(row).first()["values"]
    assert float(values["d"]) == 2.0**-44 and values["d"].lower().startswith("5.684341886080802e-")
    assert values["geo"] == '{"lat":null,"lon":1.5}'


def test_serving_types_come_from_any_schema(spark):
    row = spark.sql("SELECT 'x' AS id, 5000000000L AS n, CAST(1.5 AS DECIMAL(4,1)) AS m, map('a', 0.1D) AS f, current_date() AS day")
    served = serving.project_serving_types(row, "id")
    assert served.columns == ["id", "n", "m", "null_key", "int_overflow"]
    assert tuple(served.first()) == ("x", 5_000_000_000, 1.5, False, True)
    assert str(serving.exact_decimals(row.select("f")).first()["f"]["a"]) == "0.100000000000"


def test_distinct_keys_are_counted_in_one_pass(spark):
    rows = spark.range(5_000).selectExpr("'a' AS g", "id % 999 AS k")
    assert sketches.approx_distinct(rows, "g", "k").first()["est_keys"] == 999


def test_a_definition_reads_results_stored_by_an_earlier_run(spark, tmp_path):
    def run(name, query, upstreams):
        definition = spark.createDataFrame([(name, query, "n bigint", "s3", None, upstreams, 0)], f"{cycle.DEFINITION_SCHEMA}, level int")
        return cycle.run_definitions(spark, definition, str(tmp_path / name), results=str(tmp_path / "results"))[0]

    assert run("first_result", "SELECT 7 AS n", [])["rows"] == 1
    spark.catalog.dropTempView("first_result")
    assert run("second_result", "SELECT n + length('\t') AS n FROM first_result;", ["first_result"])["error"] is None
    assert spark.table("second_result").collect() == [(8,)]
    assert "source table" in run("nation", "SELECT 1 AS n", [])["error"]


def test_a_cycle_builds_a_chain_of_changed_definitions(spark, tmp_path):
    # Definition folders and an empty state, made up for the test.
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    texts = {"third": ("SELECT n + 1 FROM second", ["second"]), "second": ("SELECT sum(n) FROM first", ["first"]), "first": ("SELECT r_regionkey FROM region", [])}
    files = []
    for name, (query, upstreams) in texts.items():
        config = json.dumps({"run_code": "RUN", "version": "1", "depends_on": upstreams})
        files += [(f"s3a://x/input/{name}/{file}", None, len(text), text.encode()) for file, text in (("config.json", config), (f"{name}.hql", query), (f"{name}.ddl", "n bigint"))]
    save("definition_files", files, "path string, modified_at timestamp_ntz, length bigint, content binary")
    save("vault_fingerprints", [], "insight_name string, version string, csum string")
    save("status_ledger", [], "insight string, status string")
    save("completion_markers", [], "path string, written_at timestamp_ntz, size bigint")
    save("export_lines", [], "input_file string, line_no bigint, line string")
    save("load_events", [], "s3_bucket string, input_file string, insight_name string, dynamo_key string")
    save("served_items", [], "insight_name string, item_key string, item string, written_at timestamp_ntz")
    for name in WAREHOUSE_TABLES:
        save(name, [(1,), (2,)] if name == "region" else [], "r_regionkey bigint")
    found = {r.insight: (r.status, r.rows) for r in cycle.full_refresh_cycle(spark, str(tmp_path)).collect()}
    assert found == {"first": ("materialized", 2), "second": ("materialized", 1), "third": ("materialized", 1)}
    assert spark.table("third").collect() == [(4,)]
