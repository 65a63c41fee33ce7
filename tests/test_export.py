"""Export, line classification, key validation and last-write-wins loads."""

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dirs
from vantage import session
from vantage.operators import export, tables
from vantage.plans import cycle, jobs

LINES = "input_file string, line_no bigint, line string"


def test_bucket_counts():
    assert [export.bucket_count(n) for n in (0, 49999, 50000, 100000)] == [1, 1, 2, 3]


def test_bucket_plan_on_empty_table(spark):
    r = export.bucket_plan(spark.createDataFrame([], "k string")).first()
    assert (r.row_count, r.buckets) == (0, 1)


def test_line_outcomes(spark):
    rows = [("f", 1, ""), ("f", 2, "{}"), ("f", 3, "not json"), ("f", 4, '{"k":"a"}'), ("f", 5, "{'k': 'a'}"),
            ("f", 6, "[1, 2, 3]"), ("f", 7, '{"k": "a", "v": NaN}'), ("f", 8, '{"k": "a"'),
            ("f", 9, '{"k": "a"} x'), ("f", 10, ' {"k": "a"}\n'), ("f", 11, '{"k":"a"}] {"b":1}'),
            ("f", 12, '{"k":"a"}] junk }'), ("f", 13, '{"k":"a"},{"b":1}'), ("f", 14, '{"k":"a"},')]
    got = {r.line_no: r.outcome for r in export.classify_lines(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {1: "short", 2: "short", 3: "malformed", 4: "parsed", 5: "malformed", 6: "malformed",
                   7: "parsed", 8: "malformed", 9: "malformed", 10: "parsed", 11: "malformed", 12: "malformed",
                   13: "malformed", 14: "malformed"}


def test_key_reasons(spark):
    lines = ['{"k": "a"}', '{"k": " a "}', '{"k": ""}', '{"k": "\\t"}', '{"k": 7}', '{"k": null}', '{"x": 1}',
             '{"k": "\\u2003\\u001c"}', '{"k": "b", "n": [1, {"z": Infinity}]}', '{"k": "c", "s": "NaN"}',
             '{"k": true}']
    df = spark.createDataFrame([("f", i + 1, s, "k") for i, s in enumerate(lines)], LINES + ", dynamo_key string")
    got = {r.line_no: (r.reason, r.item_key) for r in export.classify_lines(df, F.col("dynamo_key")).collect()}
    assert got == {
        1: (None, "a"), 2: (None, " a "), 3: ("blank_key", None), 4: ("blank_key", None),
        5: ("key_not_string", None), 6: ("null_key", None), 7: ("missing_key", None),
        8: ("blank_key", None), 9: ("not_decimal", None), 10: (None, "c"), 11: ("key_not_string", None),
    }


def test_last_write_wins_and_upsert_idempotent(spark):
    acc = spark.createDataFrame(
        [("i", "a", "f1", 1, '{"k":"a","v":"x"}'), ("i", "a", "f1", 2, '{"k":"a","v":"y"}'),
         ("i", "b", "f0", 9, '{"k":"b"}')],
        "insight_name string, item_key string, input_file string, line_no bigint, line string")
    latest = export.last_write_wins(acc)
    assert {(r.item_key, r.line_no) for r in latest.collect()} == {("a", 2), ("b", 9)}
    base = spark.createDataFrame([("i", "a", "old", None), ("i", "z", "keep", None), ("i", "z", "keep", None)],
                                 "insight_name string, item_key string, item string, written_at timestamp_ntz")
    once = export.upsert_by_key(base, latest)
    twice = export.upsert_by_key(once, latest)
    rows = sorted(tuple(r) for r in once.collect())
    assert once.columns == twice.columns
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert ("i", "z", "kept", None, None, "keep") in rows
    assert ("i", "a", "export", "f1", 2, '{"k":"a","v":"y"}') in rows


def test_store_loads_again_and_again(spark):
    run = session.new_run_dir(spark, "test_loads")
    tables.write_version(spark.createDataFrame([("i", "z", "{}")], "insight_name string, item_key string, item string"), f"{run}/store")
    events = spark.createDataFrame([("b", "f1", "i", "k")], "s3_bucket string, input_file string, insight_name string, dynamo_key string")
    lines = [("s3a://b/f1", 1, '{"k":"a","v":1}'), ("s3a://b/f1", 2, '{"k":"a","v":2}'), ("s3a://b/f1", 3, "junk!")]
    for turn in range(2):
        cycle.run_load(spark, spark.createDataFrame(lines, LINES), events, f"{run}/store", f"{run}/load{turn}")
        got = {tuple(r) for r in tables.read_table(spark, f"{run}/store").collect()}
        assert got == {("i", "a", "export", "s3a://b/f1", 2, '{"k":"a","v":2}'), ("i", "z", "kept", None, None, "{}")}


def test_export_round_trip(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/insight_rows.parquet")
    target = session.new_run_dir(spark, "test_export") + "/out"
    path = export.export_bucketed_json(rows, "k", target, buckets=3)
    back = export.read_export(spark, path, rows.schema)
    assert back.drop("file").exceptAll(rows).count() == 0
    assert rows.exceptAll(back.drop("file")).count() == 0
    per_key = back.groupBy("k").agg(F.countDistinct("file").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert back.select("file").distinct().count() <= 3
    nan_in = rows.filter(F.isnan("d")).count()
    assert back.filter(F.isnan("d")).count() == nan_in


def test_read_json_lines_numbers_lines(spark):
    target = session.new_run_dir(spark, "test_lines")
    df = spark.createDataFrame([(i, f"v{i}") for i in range(25)], "id int, v string")
    path = export.export_bucketed_json(df, "v", target, buckets=2)
    lines = export.read_json_lines(spark, path)
    per_file = lines.groupBy("input_file").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
                                               F.count("*").alias("n")).collect()
    assert sum(r.n for r in per_file) == 25
    assert all(r.lo == 1 and r.hi == r.n for r in per_file)


# Plain-Python statement of the load rules over the real export lines.

def _classify(line):
    if len(line) < 5:
        return "short", None
    try:
        v = json.loads(line)
    except ValueError:
        return "malformed", None
    return ("parsed", v) if isinstance(v, dict) else ("malformed", None)


def _non_finite(v):
    if isinstance(v, float):
        return math.isnan(v) or math.isinf(v)
    if isinstance(v, dict):
        return any(_non_finite(x) for x in v.values())
    if isinstance(v, list):
        return any(_non_finite(x) for x in v)
    return False


def _python_load(tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/export_lines.parquet")
    events = pd.read_parquet(f"{tables_dir}/load_events.parquet").drop_duplicates()
    events = events.assign(full="s3a://" + events.s3_bucket + "/" + events.input_file)
    ann = lines.merge(events[["full", "insight_name", "dynamo_key"]], left_on="input_file", right_on="full")
    rejects, accepted, outcome = set(), [], Counter()
    for r in ann.itertuples():
        o, v = _classify(r.line)
        outcome[(r.insight_name, o)] += 1
        if o != "parsed":
            continue
        k = r.dynamo_key
        if k not in v:
            reason = "missing_key"
        elif v[k] is None:
            reason = "null_key"
        elif not isinstance(v[k], str):
            reason = "key_not_string"
        elif v[k].strip() == "":
            reason = "blank_key"
        elif _non_finite(v):
            reason = "not_decimal"
        else:
            reason = None
        if reason:
            rejects.add((r.input_file, r.line_no, r.insight_name, reason))
        else:
            accepted.append((r.insight_name, v[k], r.input_file, r.line_no))
    latest = {}
    for ins, key, f, ln in accepted:
        if (ins, key) not in latest or (f, ln) > latest[(ins, key)]:
            latest[(ins, key)] = (f, ln)
    return lines, rejects, accepted, latest


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_load_matches_python(spark, tables_dir):
    lines, rejects, accepted, latest = _python_load(tables_dir)
    outcomes = {(r.input_file, r.line_no): r.outcome for r in jobs.parsed_export_lines(spark, tables_dir).collect()}
    assert outcomes == {(r.input_file, r.line_no): _classify(r.line)[0] for r in lines.itertuples()}
    assert {tuple(r) for r in jobs.export_key_rejects(spark, tables_dir).collect()} == rejects
    got = {(r.insight_name, r.item_key): (r.input_file, r.line_no)
           for r in jobs.latest_export_items(spark, tables_dir).collect()}
    assert got == latest
    summary = {r.insight_name: r for r in jobs.load_quality_summary(spark, tables_dir).collect()}
    for ins, s in summary.items():
        assert s.lines == s.short + s.malformed + s.rejected + s.superseded + s.stored
        assert s.stored == sum(1 for (i, _) in latest if i == ins)


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_key_skew_and_distinct_estimates(spark, tables_dir):
    _, _, accepted, latest = _python_load(tables_dir)
    counts = Counter((ins, key) for ins, key, _, _ in accepted)
    per: dict = {}
    for (ins, key), n in counts.items():
        per.setdefault(ins, []).append((-n, key.encode("utf-8"), key, n))
    want = {(ins, rank, key, n) for ins, lst in per.items() for rank, (_, _, key, n) in enumerate(sorted(lst)[:10], 1)}
    assert {tuple(r) for r in jobs.export_key_skew(spark, tables_dir).collect()} == want
    exact = Counter(ins for ins, _ in latest)
    for r in jobs.approx_distinct_item_keys(spark, tables_dir).collect():
        n = exact[r.insight_name]
        if n < 1000:
            assert r.est_keys == n
        else:
            assert abs(r.est_keys - n) <= 0.06 * n


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_staleness_matches_python(spark, tables_dir):
    _, _, _, latest = _python_load(tables_dir)
    served = pd.read_parquet(f"{tables_dir}/served_items.parquet")
    stored: dict = {}
    for ins, key, ts in zip(served.insight_name, served.item_key, served.written_at):
        stored[(ins, key)] = max(ts, stored.get((ins, key), ts))
    want: dict = {}
    for (ins, key), ts in stored.items():
        w = want.setdefault(ins, Counter())
        w["served_items"] += 1
        if (ins, key) in latest:
            w["refreshed"] += 1
        else:
            w["stale"] += 1
    for (ins, key) in latest:
        if (ins, key) not in stored:
            want.setdefault(ins, Counter())["new_items"] += 1
    got = {r.insight_name: r for r in jobs.served_item_staleness(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for ins, w in want.items():
        r = got[ins]
        assert (r.served_items, r.refreshed, r.stale, r.new_items) == (
            w["served_items"], w["refreshed"], w["stale"], w["new_items"])
        stale_ts = [ts for (i, k), ts in stored.items() if i == ins and (i, k) not in latest]
        assert (r.oldest_stale_write is None) == (not stale_ts)
        if stale_ts:
            assert pd.Timestamp(r.oldest_stale_write) == min(stale_ts)
