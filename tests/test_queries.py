"""Checks of saved SELECTs, source-table changes and refreshed groups, against hand-written cases and full computations."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from vantage import session
from vantage.operators import queries, tables, versions
from vantage.plans import upkeep

ORDERS = StructType().add("o_n", IntegerType()).add("o_list", ArrayType(IntegerType())).add("o_st", StructType().add("x", IntegerType()))
SOURCES = {"orders": ORDERS, "nation": StructType().add("n_name", StringType())}

#: name, SELECT, the tables it reads (None: not one valid SELECT), the columns it returns (None: it does not resolve)
CASES = [
    ("plain", "SELECT o_n FROM Orders", ["orders"], 1),
    ("closed", "select ';' from ORDERS; -- a;b", ["orders"], 1),
    ("twice_closed", "select 1;;", None, None),
    ("two_queries", "select 1; select 2", None, None),
    ("cut_in_two", "select o_n; from orders", None, None),
    ("command", "drop view orders", None, None),
    ("insert", "insert into orders select 1", None, None),
    ("empty", "", None, None),
    ("no_table", "select 1 as a, 'from nation' as b /* from nation */", [], 2),
    ("own_name", "with nation as (select o_n from orders) select * from nation", ["orders"], 1),
    ("same_name_inside", "with nation as (select * from nation) select * from nation", ["nation"], 1),
    ("unused_part", "with a as (select 1 from nation) select 2", ["nation"], 1),
    ("nested", "select (select max(n_name) from nation) m from range(3) where exists (select 1 from plain)", ["nation", "plain"], 1),
    ("only_inside", "select (select max(n_name) from nation)", ["nation"], 1),
    ("from_first", "select o_n from orders where exists (from nation)", ["nation", "orders"], 1),
    ("table_inside", "select o_n from orders where n_name in (table nation)", ["nation", "orders"], None),
    ("reads_result", "select A, b from `odd-name`", ["odd-name"], 2),
    ("odd-name", "select o_n, o_n from orders", ["orders"], 2),
    ("no_such_column", "select nope from orders", ["orders"], None),
    ("no_such_field", "select o_st.y from orders", ["orders"], None),
    ("no_such_table", "select 1 from nowhere", ["nowhere"], None),
    ("quoted_semicolon", "select o_n as `a; -- b` from orders where '; -- ' = '; -- c'", ["orders"], 1),
    ("cut_before_comment", "select o_n; -- a\n from orders", None, None),
    ("result_name_reused", "select * from plain, (with plain as (select n_name, 1 as b from nation) select * from plain) x", ["nation", "plain"], 3),
    ("types_do_not_fit", "select o_n + o_list from orders", ["orders"], 1),
]
COLUMNS = [("plain", 1, "o_n", "int"), ("odd-name", 1, "a", "varchar(10)"), ("odd-name", 2, "b", "not a type"), ("reads_result", 1, "a", "int")]


def cases(spark):
    return spark.createDataFrame([(name, text) for name, text, _, _ in CASES], "name string, query string")


def test_tables_read(spark):
    found = {r.name: r.tables for r in queries.tables_read(cases(spark)).collect()}
    assert found == {name: read for name, _, read, _ in CASES}


def test_closed_queries_parse_at_once(spark, monkeypatch):
    client = type(spark._jvm._gateway_client)
    calls, send = [], client.send_command
    texts = spark.createDataFrame([(f"d{i}", f"SELECT o_n FROM orders JOIN nation ON o_n = {i};\n-- a note") for i in range(200)], "name string, query string")
    monkeypatch.setattr(client, "send_command", lambda self, *args, **named: (calls.append(1), send(self, *args, **named))[1])
    found = queries.tables_read(texts)
    assert len(calls) < 200 * 20
    assert {tuple(r.tables) for r in found.collect()} == {("nation", "orders")}


def test_queries_with_one_from_take_few_calls(spark, monkeypatch):
    client = type(spark._jvm._gateway_client)
    calls, send = [], client.send_command
    texts = spark.createDataFrame([(f"d{i}", f"SELECT o_n FROM orders JOIN nation ON o_n = {i}") for i in range(200)], "name string, query string")
    monkeypatch.setattr(client, "send_command", lambda self, *args, **named: (calls.append(1), send(self, *args, **named))[1])
    found = queries.tables_read(texts)
    assert len(calls) < 200 * 7
    assert {tuple(r.tables) for r in found.collect()} == {("nation", "orders")}


def test_queries_resolve_without_running(spark):
    columns = spark.createDataFrame(COLUMNS, "name string, position int, column_name string, column_type string")
    found = {r.name: r for r in queries.check(cases(spark), columns, SOURCES).collect()}
    assert {name: r.selected_columns for name, r in found.items()} == {name: width for name, _, _, width in CASES}
    status = {name: found[name].status for name in ("plain", "odd-name", "reads_result", "nested", "command")}
    assert status == {"plain": "ok", "odd-name": "ok", "reads_result": "column_count", "nested": "column_count", "command": "unresolved"}


def test_results_read_need_no_views(spark, monkeypatch):
    made, frame = [], type(spark.range(0))
    create = frame.createOrReplaceTempView
    monkeypatch.setattr(frame, "createOrReplaceTempView", lambda self, name: (made.append(name), create(self, name))[1])
    texts = [(f"d{i}", f"SELECT v{i - 1} FROM D{i - 1};" if i else "SELECT n_name FROM nation") for i in range(30)]
    columns = spark.createDataFrame([(f"d{i}", 1, f"v{i}", "int") for i in range(30)], "name string, position int, column_name string, column_type string")
    found = queries.check(spark.createDataFrame(texts, "name string, query string"), columns, SOURCES).collect()
    assert {(r.status, r.selected_columns) for r in found} == {("ok", 1)} and len(found) == 30
    assert set(made) == {"`nation`", "`orders`"}


def test_upstream_differences(spark):
    reads = [("a", ["orders", "b_result"]), ("B_Result", ["c", "b_result"]), ("c", None), ("d", [])]
    edges = [("a", "b_RESULT"), ("a", "gone"), ("c", "a"), ("d", "d")]
    found = queries.upstream_differences(
        spark.createDataFrame(reads, "name string, tables array<string>"), spark.createDataFrame(edges, "name string, upstream string")
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("B_Result", "B_Result", "undeclared"), ("B_Result", "c", "undeclared"), ("a", "gone", "unread"), ("d", "d", "unread"),
    ]


def test_changed_tables(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    rows = [(1, None, noon), (2, "x", noon), (2, "x", noon), (None, "1", None)]

    def table(found):
        return spark.createDataFrame(found, "a int, b string, t timestamp_ntz")

    later = [(1, None, noon + dt.timedelta(microseconds=1)), *rows[1:]]
    now = {"same": rows[::-1], "copies": rows + rows[1:2], "micros": later, "emptied": [], "new": rows, "new_empty": [], "still_empty": []}
    before = {"same": rows, "copies": rows, "micros": rows, "emptied": rows, "still_empty": []}
    seen = [versions.fingerprints({name: table(found) for name, found in side.items()}) for side in (now, before)]
    assert sorted(r.table for r in versions.changed_tables(*seen).collect()) == ["copies", "emptied", "micros", "new"]


def test_fingerprints_tell_nulls_apart_and_ignore_storage(spark):
    def differ(left, right, schema, other=None):
        sides = [versions.fingerprint(spark.createDataFrame([row], found)).first() for row, found in ((left, schema), (right, other or schema))]
        return sides[0] != sides[1]

    assert differ((None, "x"), ("x", None), "a string, b string")
    assert differ((None, True), (True, None), "a boolean, b boolean")
    assert differ(([None, 1],), ([1, None],), "a array<int>")
    assert differ(({"x": None, "y": 1},), ({"x": 1, "y": None},), "a struct<x: int, y: int>")
    assert differ((1,), (1,), "a int", "b int")
    assert not differ((1, "x"), (1, "x"), "a int, `b.c` string", "a bigint, `b.c` string")


def test_fingerprints_hash_plain_columns_without_text(spark):
    plan = versions.fingerprint(spark.createDataFrame([], "a int, b string, c double, d decimal(9,2), e timestamp_ntz, f date"))._jdf.queryExecution().toString()
    assert "xxhash64" in plan and "json" not in plan.lower()


def test_refreshed_customers_equal_a_full_computation(spark):
    rng = random.Random(5)
    schema = "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"
    day = dt.datetime(2026, 3, 1)

    def order(key):
        price = rng.choice([None, 0.005, 1.115, round(rng.uniform(1, 99), 3)])
        return (key, rng.choice([None, *range(40)]), price, rng.choice([None, day + dt.timedelta(days=rng.randrange(9))]))

    old = [order(key) for key in range(150)] + [(900, 77, 1.0, day)]
    new = [order(row[0]) if row[0] % 30 == 0 else row for row in old[5:150]] + [order(key) for key in range(200, 204)]
    before, now = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    target = session.new_run_dir(spark, "test_refresh")
    tables.write_version(upkeep.customer_orders(before), target)
    first = upkeep.refresh_customer_orders(before, now, target).collect()
    touched = {row[1] for row in set(old) ^ set(new)}
    full = {tuple(r) for r in upkeep.customer_orders(now).collect()}
    assert {tuple(r)[:4] for r in first} == full and len(first) == len(full)
    assert all(r.refreshed == (r.o_custkey in touched) for r in first) and 77 not in {r.o_custkey for r in first}
    again = upkeep.refresh_customer_orders(now, now, target)
    assert {tuple(r)[:4] for r in again.collect()} == full and again.filter(F.col("refreshed")).isEmpty()
