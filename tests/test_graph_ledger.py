"""Dependency graph, ledger state and transitions."""

import datetime as dt
from collections import deque

import pytest

from tests.conftest import data_dirs
from vantage.operators import ledger
from vantage.plans import jobs

EDGES = "name string, upstream string, upstream_defined boolean"


def _edges(spark, pairs, defined):
    return spark.createDataFrame([(a, b, b in defined) for a, b in pairs], EDGES)


def _py_closure(pairs):
    adj: dict = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
    out = {}
    for src in adj:
        seen, q = {}, deque([(n, 1) for n in adj[src]])
        while q:
            n, h = q.popleft()
            if n in seen:
                continue
            seen[n] = h
            for m in adj.get(n, ()):
                q.append((m, h + 1))
        for n, h in seen.items():
            out[(src, n)] = h
    return out


@pytest.mark.parametrize("tables_dir", data_dirs())
def test_closure_matches_python_on_tables(spark, tables_dir):
    pairs = [(r.name, r.upstream) for r in jobs.dependency_edges(spark, tables_dir).collect()]
    got = {(r.name, r.upstream): r.hops for r in jobs.transitive_upstreams(spark, tables_dir).collect()}
    assert got == _py_closure(pairs)


def test_typed_ledger_tokens(spark):
    df = spark.createDataFrame([("a", "PROCESSING, ,run_a,run_a"), ("b", "PENDING,PROCESSING, ,t_abcd"),
                                ("c", None), ("d", "")], "insight string, status string")
    got = {r.insight: (r.pending, r.processing, r.run_ids) for r in ledger.typed_ledger(df).collect()}
    assert got == {"a": (False, True, ["run_a"]), "b": (True, True, ["t_abcd"]), "c": (False, False, []),
                   "d": (False, False, [])}
    clean = {r.insight: r.status for r in ledger.clean_ledger_text(df).collect()}
    assert clean == {"a": "PROCESSING,run_a", "b": "PENDING,PROCESSING,t_abcd", "c": "", "d": ""}


def test_transitions_late_and_repeated_events(spark):
    t = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame([
        (1, "i", "changed", None, t, t),
        (2, "i", "Started", "run_1", t + dt.timedelta(hours=1), t + dt.timedelta(days=2)),
        (2, "i", "Started", "run_1", t + dt.timedelta(hours=1), t + dt.timedelta(days=2)),
        (3, "i", "done", "run_1", t + dt.timedelta(hours=2), t + dt.timedelta(hours=2)),
        (4, "j", "started", None, t, t),
        (5, "j", "bogus", None, t + dt.timedelta(hours=5), t),
    ], "event_id bigint, insight string, action string, run_id string, event_time timestamp_ntz, "
       "received_at timestamp_ntz")
    led = spark.createDataFrame([("i", "PENDING,run_0"), ("k", "PROCESSING")], "insight string, status string")
    got = {r.insight: (r.pending, r.processing, r.run_ids) for r in ledger.apply_transitions(led, ev).collect()}
    assert got == {"i": (False, False, ["run_0", "run_1"]), "j": (False, True, []), "k": (False, True, [])}
    stuck = {r.insight for r in ledger.stuck_runs(ev, dt.timedelta(hours=1)).collect()}
    assert stuck == {"j"}


def test_regeneration_is_one_hop(spark):
    led = spark.createDataFrame([("c", "PENDING")], "insight string, status string")
    cfg = spark.createDataFrame([("c", ["b"], True), ("b", ["a"], True)],
                                "name string, depends_on array<string>, regenerate_all boolean")
    assert [r.insight for r in ledger.regeneration_additions(led, cfg).collect()] == ["b"]


def test_clear_markers_keeps_other_objects(spark):
    m = spark.createDataFrame([
        ("s3a://r/notifications/a/_SUCCESS", None, 0), ("s3a://r/notifications/a/_SUCCESS.tmp", None, 0),
        ("s3a://r/notifications/b/", None, 0), ("s3a://r/notifications/b/_SUCCESS", None, 0)],
        "path string, written_at timestamp_ntz, size bigint")
    names = spark.createDataFrame([("a",), ("zzz",)], "insight string")
    kept = sorted(r.path for r in ledger.clear_markers(m, names).collect())
    assert kept == ["s3a://r/notifications/a/_SUCCESS.tmp", "s3a://r/notifications/b/",
                    "s3a://r/notifications/b/_SUCCESS"]


def test_running_mean_with_hot_and_null_keys(spark):
    from pyspark.sql import functions as F

    from vantage.operators.windows import running_mean

    # Made-up orders: key 1 holds most rows, key None is its own key, and
    # values and dates have nulls.
    rows = [(i, 1 if i % 4 else (None if i % 8 == 0 else 2), None if i % 5 == 0 else float(i), i % 7) for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, v double, d int")
    got = running_mean(df, "k", [F.col("d").asc(), F.col("id").asc()], "v", frame=3, partitions=5)
    by_key: dict = {}
    for i, k, v, d in rows:
        by_key.setdefault(k, []).append((d, i, v))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for pos, (d, i, v) in enumerate(items):
            window = [x[2] for x in items[max(0, pos - 2):pos + 1] if x[2] is not None]
            want[i] = (pos + 1, sum(window) / len(window) if window else None)
    def rounded(pair):
        seq, mean = pair
        return seq, None if mean is None else round(mean, 9)

    assert {r.id: rounded((r.seq, r.running_mean)) for r in got.collect()} == {i: rounded(p) for i, p in want.items()}
