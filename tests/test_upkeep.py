"""Rebuilds, previews, audits and time joins against plain-Python statements of their rules."""

import datetime as dt
import decimal
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dirs
from tests.test_export import _python_load
from vantage import session
from vantage.functions.json_values import exact_fields, fits_type, json_text, plain_number
from vantage.operators import intervals, items, schedule, store, tables, versions
from vantage.plans import cycle, jobs, upkeep

ITEMS = "insight_name string, item_key string, source string, input_file string, line_no bigint, item string"
START = dt.datetime(2026, 3, 1)


def read(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet").astype(object).where(lambda x: x.notna(), None)


def exact(text):
    """A JSON value that compares by meaning: numbers as decimals, true apart from 1."""
    def marked(value):
        if isinstance(value, bool) or value is None:
            return ("const", value)
        if isinstance(value, dict):
            return {k: marked(v) for k, v in value.items()}
        return [marked(v) for v in value] if isinstance(value, list) else value

    return marked(json.loads(text, parse_int=decimal.Decimal, parse_float=decimal.Decimal))


# ------------------------------------------------------------------ store --

def test_insights_are_replaced_one_by_one(spark):
    target = session.new_run_dir(spark, "test_store")

    def rows(*found):
        return spark.createDataFrame([(i, k, "kept", None, None, v) for i, k, v in found], ITEMS)

    def kept():
        return sorted((r.insight_name, r.item_key, r.item) for r in store.read_items(spark, target).collect())

    first = rows(("a", "1", "x"), ("a", "2", "x"), ("b", "1", "x"), ("c", "1", "x"))
    store.replace_insights(first, first.select("insight_name"), target)
    names = spark.createDataFrame([("a",), ("a",), ("b",)], "insight_name string")
    for _ in range(2):
        store.replace_insights(rows(("a", "3", "y"), ("c", "9", "not named")), names, target)
        assert kept() == [("a", "3", "y"), ("c", "1", "x")]
    untouched = {r.batch for r in spark.read.orc(f"{target}/live/*").filter("insight_name = 'c'").collect()}
    assert len(untouched) == 1
    store.compact(spark, target)
    assert kept() == [("a", "3", "y"), ("c", "1", "x")]


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_rebuild_matches_python(spark, tables_dir):
    lines, _, _, latest = _python_load(tables_dir)
    events = read(tables_dir, "load_events")
    files = set(lines.input_file)
    rebuilt = {e.insight_name for e in events.itertuples() if f"s3a://{e.s3_bucket}/{e.input_file}" in files}
    text = {(r.input_file, r.line_no): r.line for r in lines.itertuples()}
    want = {(*key, "export", *place, text[place]) for key, place in latest.items()}
    want |= {(r.insight_name, r.item_key, "kept", None, None, r.item) for r in read(tables_dir, "served_items").itertuples() if r.insight_name not in rebuilt}
    found = upkeep.rebuild_served_tables(spark, tables_dir).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


# ------------------------------------------------------------ JSON values --

def test_numbers_of_equal_value_have_one_spelling(spark):
    same = [["1", "1.0", "10e-1", "0.1E1", "1.000"], ["0", "-0", "0.0", "0e5"], ["-0.00012", "-1.2e-4", "-12.0E-5"], ["120", "1.2e2", "12e1"],
            ["123456789012345678901234567890", "123456789012345678901234567890.0"], ["1e400", "10e399"], ["12345678901234567890.125"]]
    rows = spark.createDataFrame([(i, text) for i, texts in enumerate(same) for text in texts], "i int, text string")
    found = rows.select("i", "text", plain_number(F.col("text")).alias("plain")).collect()
    assert {r.i: r.plain for r in found} == {i: p for i, p in {(r.i, r.plain) for r in found}} and len({r.plain for r in found}) == len(same)
    assert all(decimal.Decimal(r.plain) == decimal.Decimal(r.text) for r in found)


def test_fields_compare_by_meaning(spark):
    text = r'{"a": {"y": 1.0, "x": "1"}, "b": "\u00e9\n", "b": "é, {1.0}", "n": null, "l": [1, 2.50], "t": true}'
    other = '{"t":true,"l":[1.0,2.5],"n":null,"b":"é, {1.0}","a":{"x":"1","y":1}}'
    rows = spark.createDataFrame([(text,), (other,), ("[1]",), ("{bad",), (None,)], "text string")
    fields = [r[0] for r in rows.select(F.transform_values(exact_fields(F.col("text")), lambda _, v: json_text(v))).collect()]
    assert fields[0] == fields[1] and fields[2:] == [None] * 3
    assert json.loads(fields[0]["a"]) == {"x": "1", "y": 1} and fields[0]["n"] == "null"


def test_values_fit_their_served_types(spark):
    cases = [("1", "Int", True), ("1.0", "Int", True), ("1.5", "Int", False), ("2147483648", "Int!", False), ("-2147483648", "Int", True), ('"1"', "Int", False),
             ("1e3", "Float", True), ("true", "Float", False), ('"a"', "String!", True), ("1", "String", False), ("false", "Boolean", True), ('"false"', "Boolean", False),
             ("[1, null, 2.0]", "[Int]", True), ("[1, 2.5]", "[Int]", False), ("[]", "[String]", True), ("1", "[Int]", False), ("[1]", "Int", False), ('{"x": 1}', "String", False)]
    rows = spark.createDataFrame([(i, f'{{"v": {value}}}', kind) for i, (value, kind, _) in enumerate(cases)], "i int, text string, kind string")
    found = {r.i: r.fits for r in rows.select("i", fits_type(exact_fields(F.col("text"))["v"], F.col("kind")).alias("fits")).collect()}
    assert found == {i: fits for i, (_, _, fits) in enumerate(cases)}


def test_field_changes_by_hand(spark):
    stored = spark.createDataFrame([("i", "a", '{"k":"a","n":1.0,"old":null,"s":"x"}'), ("i", "z", "{}")], "insight_name string, item_key string, item string")
    updates = spark.createDataFrame([("i", "a", '{"s":"y","n":1,"k":"a","new":[1]}'), ("i", "b", '{"k":"b"}')], "insight_name string, item_key string, line string")
    found = {tuple(r) for r in items.field_changes(stored, updates).collect()}
    assert found == {("i", "a", "old", "removed", "null", None), ("i", "a", "s", "changed", '"x"', '"y"'), ("i", "a", "new", "added", None, "[1]"), ("i", "b", "k", "added", None, '"b"')}


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_field_changes_match_python(spark, tables_dir):
    lines, _, _, latest = _python_load(tables_dir)
    text = {(r.input_file, r.line_no): r.line for r in lines.itertuples()}
    stored = {(r.insight_name, r.item_key): exact(r.item) for r in read(tables_dir, "served_items").itertuples()}
    want = {}
    for key, place in latest.items():
        old, new = stored.get(key, {}), exact(text[place])
        for field in old.keys() | new.keys():
            if field not in old or field not in new or old[field] != new[field]:
                want[(*key, field)] = ("added" if field not in old else "removed" if field not in new else "changed", old.get(field), new.get(field))
    found = upkeep.item_field_changes(spark, tables_dir).collect()
    assert {tuple(r[:3]): (r.change, *(v and exact(v) for v in (r.old_value, r.new_value))) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_type_audit_matches_python(spark, tables_dir):
    def fits(value, kind):
        if kind.startswith("["):
            return isinstance(value, list) and all(v == ("const", None) or fits(v, kind.strip("[]")) for v in value)
        number = isinstance(value, decimal.Decimal)
        return {"String": isinstance(value, str), "Float": number, "Boolean": value in (("const", True), ("const", False)),
                "Int": number and value == int(value) and -(2**31) <= value < 2**31}[kind]

    held = {}
    for r in read(tables_dir, "served_items").drop_duplicates(["insight_name", "item_key"]).itertuples():
        held.setdefault(r.insight_name, []).append(exact(r.item))
    want = set()
    for r in jobs.serving_type_map(spark, tables_dir).filter("served_type IS NOT NULL").collect():
        values = [item.get(r.column_name, ("const", None)) for item in held.get(r.name, [])]
        known = [v for v in values if v != ("const", None)]
        if values:
            want.add((*r, len(values), len(values) - len(known), sum(not fits(v, r.served_type.rstrip("!")) for v in known)))
    assert {tuple(r) for r in upkeep.served_type_audit(spark, tables_dir).collect()} == want and want


# ------------------------------------------------------------- time joins --

def test_latest_event_is_carried_across_ranges(spark):
    rng = random.Random(4)
    events = [(i, rng.choice(["hot", "hot", "hot", "a", None]), START + dt.timedelta(hours=rng.randint(0, 40))) for i in range(300)]
    moments = [(i, rng.choice(["hot", "a", "none", None]), START + dt.timedelta(minutes=rng.randint(-200, 2600))) for i in range(300)]
    found = intervals.latest_before(
        spark.createDataFrame(moments, "id int, key string, at timestamp_ntz"), spark.createDataFrame(events, "n int, key string, t timestamp_ntz"),
        "key", "at", "t", order=["n"], partitions=7)
    for r in found.collect():
        known = [(t, n) for n, key, t in events if key == r.key and key and t <= r.at]
        assert (r.latest and (r.latest.t, r.latest.n)) == max(known, default=None)
    assert found.count() == len(moments)


def test_overlapping_spans_meet_once(spark):
    rng = random.Random(5)

    def spans(count):
        starts = [START + dt.timedelta(minutes=30 * rng.randint(0, 400)) for _ in range(count)]
        return [(i, rng.choice("ab"), s, rng.choice([None, s, s + dt.timedelta(minutes=30 * rng.randint(0, 90)), s + dt.timedelta(days=900)])) for i, s in enumerate(starts)]

    left, right = spans(120), spans(120)
    schema = "id int, key string, begin timestamp_ntz, end timestamp_ntz"
    joined = intervals.overlapping(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "key")
    far = dt.datetime.max
    want = sorted((a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] < (b[3] or far) and b[2] < (a[3] or far))
    assert sorted((r.left.id, r.right.id) for r in joined.collect()) == want
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_run_state_and_overlaps_match_python(spark, tables_dir):
    events = read(tables_dir, "status_events").drop_duplicates("event_id")
    events = [(e.insight, e.event_time.to_pydatetime(), e.event_id, e.action.lower(), e.run_id) for e in events.itertuples()]
    want = set()
    for r in read(tables_dir, "lookup_requests").itertuples():
        if r.method.startswith("get_"):
            known = [e[1:] for e in events if e[0] == r.method[4:] and e[3] in ("started", "done") and e[1] <= r.requested_at.to_pydatetime()]
            at, _, action, run = max(known, key=lambda e: e[:2], default=(None,) * 4)
            want.add((r.request_id, r.method[4:], action == "started", run, at))
    assert {tuple(r) for r in upkeep.lookup_run_state(spark, tables_dir).collect()} == want

    begins, runs, far = {}, {}, dt.datetime.max
    for insight, at, _, action, run in events:
        if action == "started" and run is not None:
            begins[insight, run] = min(at, begins.get((insight, run), far))
    for (insight, run), begin in begins.items():
        ends = [e[1] for e in events if (e[0], e[4], e[3]) == (insight, run, "done") and e[1] >= begin]
        runs.setdefault(insight, []).append((run, begin, min(ends, default=far)))
    edges = {(e.name, e.upstream) for e in jobs.definition_edges(spark, tables_dir).collect() if e.name != e.upstream}
    want = {(n, a[0], u, b[0], max(a[1], b[1]), None if min(a[2], b[2]) == far else min(a[2], b[2]))
            for n, u in edges for a in runs.get(n, []) for b in runs.get(u, []) if a[1] < b[2] and b[1] < a[2]}
    found = upkeep.overlapping_runs(spark, tables_dir).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_sessions_match_python(spark, tables_dir):
    times = {}
    for e in read(tables_dir, "events").itertuples():
        if e.user_id is not None and e.ts is not None:
            times.setdefault(e.user_id, []).append(e.ts.to_pydatetime())
    want = set()
    for user, seen in times.items():
        found, number = [], 0
        for at in sorted(seen):
            if found and at - found[-1] > dt.timedelta(hours=6):
                number += 1
                want.add((user, number, found[0], found[-1], len(found)))
                found = []
            found.append(at)
        want.add((user, number + 1, found[0], found[-1], len(found)))
    assert {tuple(r) for r in upkeep.event_sessions(spark, tables_dir).collect()} == want


# --------------------------------------------------- schedules and chains --

def test_slots_at_midnight_and_on_sunday(spark):
    # 1 March 2026 is a Sunday.
    cases = [("hourly", START, START), ("daily", START, START), ("weekly", START, START), ("once", START, None), ("None", START, None),
             ("weekly", START - dt.timedelta(microseconds=1), START - dt.timedelta(days=7)), ("daily", START - dt.timedelta(microseconds=1), START - dt.timedelta(days=1)),
             ("hourly", START + dt.timedelta(minutes=119), START + dt.timedelta(hours=1)), ("weekly", START + dt.timedelta(days=6, hours=23), START)]
    rows = spark.createDataFrame([(i, f, m) for i, (f, m, _) in enumerate(cases)], "i int, f string, m timestamp_ntz")
    found = {r.i: r.slot for r in rows.select("i", schedule.latest_slot(F.col("f"), F.col("m")).alias("slot")).collect()}
    assert found == {i: slot for i, (_, _, slot) in enumerate(cases)}


def test_due_until_completed(spark):
    configs = spark.createDataFrame([("h", "hourly"), ("d", "daily"), ("w", "weekly"), ("o", "once"), ("new", "once"), ("n", "None")], "name string, frequency string")
    marks = [(f"s3://x/notifications/{n}/_SUCCESS", START + dt.timedelta(hours=h)) for n, h in (("h", 1), ("d", 1), ("w", -1), ("o", -99), ("x", 2))]
    markers = spark.createDataFrame([*marks, ("s3://x/notifications/w/_SUCCESS.tmp", START + dt.timedelta(hours=2))], "path string, written_at timestamp_ntz")
    assert {r.name for r in schedule.due_definitions(configs, markers).collect()} == {"h", "w", "new"}
    assert {r.name for r in schedule.due_definitions(configs, markers, START + dt.timedelta(days=1)).collect()} == {"h", "d", "w", "new"}


def test_a_chain_is_built_in_one_cycle(spark):
    out = session.new_run_dir(spark, "test_chain")
    rows = [("chain_c", "SELECT x + 1 FROM chain_b", ["chain_b"]), ("chain_b", "SELECT x * 10 FROM chain_a", ["chain_a"]), ("chain_a", "SELECT explode(array(1, 2))", []),
            ("broken", "SELECT nothing", []), ("behind", "SELECT * FROM broken", ["broken", "chain_a"]), ("loop", "SELECT 1", ["loop"])]
    definitions = spark.createDataFrame([(n, q, "x int", "s3", None, up) for n, q, up in rows], cycle.DEFINITION_SCHEMA)
    found = {r.name: r.status for r in cycle.run_chain(spark, definitions, out).collect()}
    assert found == {"chain_a": "materialized", "chain_b": "materialized", "chain_c": "materialized", "broken": "failed", "behind": "waiting", "loop": "waiting"}
    assert sorted(r.x for r in spark.table("chain_c").collect()) == [11, 21]
    assert {r.path.split("/")[-2] for r in spark.read.orc(f"{out}/markers/*").collect()} == {"chain_a", "chain_b", "chain_c"}


def test_definitions_do_not_broadcast_larger_tables(spark, monkeypatch):
    out = session.new_run_dir(spark, "test_broadcast")
    for name, rows in (("few", 10), ("many", 300_000), ("most", 3_000_000)):
        spark.read.orc(tables.write_version(spark.range(rows).selectExpr("xxhash64(id) AS id"), f"{out}/{name}")).createOrReplaceTempView(f"{name}_rows")
    plans, run, limit = {}, tables.materialize_sql, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def planned(spark, text, ddl, target):
        plans[target.split("/")[-1]] = spark.sql(text)._jdf.queryExecution().executedPlan().toString()
        return run(spark, text, ddl, target)

    monkeypatch.setattr(tables, "materialize_sql", planned)
    rows = [(f"joins_{name}", f"SELECT count(*) FROM most_rows JOIN {name}_rows USING (id)", "n bigint", "s3", None, [], 0) for name in ("few", "many")]
    report = cycle.run_definitions(spark, spark.createDataFrame(rows, f"{cycle.DEFINITION_SCHEMA}, level int"), out)
    assert {r["status"] for r in report} == {"materialized"}
    assert {name: "BroadcastHashJoin" in plan for name, plan in plans.items()} == {"joins_few": True, "joins_many": False}
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == limit


def test_exports_of_a_cycle_load_in_one_read(spark, monkeypatch):
    out, reads, read = session.new_run_dir(spark, "test_exports"), [], cycle.export.read_json_lines
    monkeypatch.setattr(cycle.export, "read_json_lines", lambda spark, path: (reads.append(path), read(spark, path))[1])
    tables.write_version(spark.createDataFrame([("old", "k", '{"k": "k"}')], "insight_name string, item_key string, item string"), f"{out}/items")
    rows = [(f"d{i}", f"SELECT concat('{i}-', id), id FROM range({i})", f"key{i} string,\nn bigint", "dynamo", f"key{i}", [], i % 2) for i in range(5)]
    report = cycle.run_definitions(spark, spark.createDataFrame(rows, f"{cycle.DEFINITION_SCHEMA}, level int"), out, f"{out}/items")
    assert {r["status"] for r in report} == {"materialized"} and len(reads) == 1
    found = {(r.insight_name, r.item_key) for r in tables.read_table(spark, f"{out}/items").collect()}
    assert found == {("old", "k")} | {(f"d{i}", f"{i}-{n}") for i in range(5) for n in range(i)}


# --------------------------------------------------------------- versions --

def test_row_differences_count_copies(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "k string, d double, a array<string>")

    nan = float("nan")
    new, old = table(("a", nan, None), ("a", nan, None), ("b", 0.0, ["x", None]), ("c", None, [])), table(("a", nan, None), ("b", -0.0, ["x", None]), ("z", 1.0, None), ("z", 1.0, None))
    found = {(r.change, r.copies, r.k) for r in versions.row_differences(new, old).collect()}
    assert found == {("added", 1, "a"), ("added", 1, "c"), ("removed", 2, "z")}
    assert {(r.change, r.k) for r in versions.row_differences(old, new).collect()} == {("removed", "a"), ("removed", "c"), ("added", "z")}
