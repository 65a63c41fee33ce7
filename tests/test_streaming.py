"""Streams give the batch result, across restarts and out-of-order arrival."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import norm
from vantage import session
from vantage.operators import export, ledger, lookup
from vantage.streaming import exports as sexports
from vantage.streaming import ledger as sledger
from vantage.streaming import lookups as slookups
from vantage.streaming.common import run_until_drained

EVENTS = ("event_id bigint, insight string, action string, run_id string, event_time timestamp_ntz, "
          "received_at timestamp_ntz")


def _arrive(df, path):
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def _rows(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_ledger_stream_with_late_and_repeated_events(spark):
    run = session.new_run_dir(spark, "test_ledger_stream")
    t = dt.datetime(2026, 3, 1)
    h = dt.timedelta(hours=1)
    early = [(1, "a", "changed", None, t, t), (2, "a", "started", "run_1", t + h, t + h),
             (5, "b", "started", "run_9", t, t)]
    late = [(3, "a", "done", "run_1", t + 2 * h, t + 3 * h), (2, "a", "started", "run_1", t + h, t + 3 * h),
            (0, "a", "changed", None, t - h, t + 4 * h), (6, "b", "DONE", "run_9", t + h, t + 5 * h)]
    start = spark.createDataFrame([("a", "PENDING,run_0"), ("c", "PROCESSING")], "insight string, status string")
    src, out, ckpt = f"{run}/in/*/*.parquet", f"{run}/out", f"{run}/ckpt"
    schema = spark.createDataFrame([], EVENTS).schema
    _arrive(spark.createDataFrame(early, EVENTS), f"{run}/in/p0")
    run_until_drained(sledger.start_ledger_stream(spark, src, schema, ckpt, out))
    want_early = ledger.apply_transitions(start, spark.createDataFrame(early, EVENTS))
    assert sledger.compact_ledger_stream(spark, out) == 0
    assert _rows(sledger.ledger_from_stream(spark, start, out)) == _rows(want_early)
    _arrive(spark.createDataFrame(late, EVENTS), f"{run}/in/p1")
    run_until_drained(sledger.start_ledger_stream(spark, src, schema, ckpt, out))
    run_until_drained(sledger.start_ledger_stream(spark, src, schema, ckpt, out))
    want = ledger.apply_transitions(start, spark.createDataFrame(early + late, EVENTS))
    assert _rows(sledger.ledger_from_stream(spark, start, out)) == _rows(want)
    assert sledger.compact_ledger_stream(spark, out) == 1
    assert _rows(sledger.ledger_from_stream(spark, start, out)) == _rows(want)


def test_export_stream_later_line_wins_across_batches(spark):
    run = session.new_run_dir(spark, "test_export_stream")
    schema = "input_file string, line_no bigint, line string"
    f1, f2 = "s3a://b/r/x_json/f1.gz", "s3a://b/r/x_json/f2.gz"
    second = [(f2, 1, '{"k": "a", "v": 2}'), (f2, 2, "not json")]
    first = [(f1, 1, '{"k": "a", "v": 1}'), (f1, 2, '{"k": "b"}'), (f1, 3, "")]
    events = spark.createDataFrame([("b", "r/x_json/f1.gz", "x", "k"), ("b", "r/x_json/f2.gz", "x", "k")],
                                   "s3_bucket string, input_file string, insight_name string, dynamo_key string")
    served = spark.createDataFrame([("x", "z", '{"k": "z"}', None)],
                                   "insight_name string, item_key string, item string, written_at timestamp_ntz")
    src, out, ckpt = f"{run}/in/*/*.parquet", f"{run}/out", f"{run}/ckpt"
    _arrive(spark.createDataFrame(second, schema), f"{run}/in/p0")
    st = spark.createDataFrame([], schema).schema
    run_until_drained(sexports.start_export_load_stream(spark, src, st, events, ckpt, out))
    assert sexports.compact_winners(spark, out) == 0
    _arrive(spark.createDataFrame(first, schema), f"{run}/in/p1")
    run_until_drained(sexports.start_export_load_stream(spark, src, st, events, ckpt, out))
    got = sexports.store_from_stream(spark, out, served)
    assert sexports.compact_winners(spark, out) == 1
    assert _rows(sexports.store_from_stream(spark, out, served)) == _rows(got)
    lines = spark.createDataFrame(first + second, schema)
    want = export.upsert_by_key(served, export.latest_items(export.classified_announced(lines, events)))
    assert _rows(got) == _rows(want)
    assert {r.item_key: r.line_no for r in got.collect()} == {"a": 1, "b": 2, "z": None}
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.reason for r in bad.collect()) == ["malformed", "short"]


def test_lookup_stream_answers_each_request_once(spark):
    run = session.new_run_dir(spark, "test_lookup_stream")
    schema = "request_id bigint, method string, key string, arguments map<string,string>, requested_at timestamp_ntz"
    t = dt.datetime(2026, 5, 1)
    reqs = [(1, "get_x", "k", {"k": "a"}, t), (2, "get_x", "k", {"k": "nope"}, t), (3, "x", "k", {"k": "a"}, t),
            (4, "get_x", "k", None, t), (5, "get_x", "k", {"k": "x' OR '1'='1"}, t)]
    items = spark.createDataFrame([("x", "a", '{"k": "a"}', t)],
                                  "insight_name string, item_key string, item string, written_at timestamp_ntz")
    src, out, ckpt = f"{run}/in/*/*.parquet", f"{run}/answers", f"{run}/ckpt"
    st = spark.createDataFrame([], schema).schema
    _arrive(spark.createDataFrame(reqs[:2], schema), f"{run}/in/p0")
    run_until_drained(slookups.start_lookup_stream(spark, src, st, items, ckpt, out))
    _arrive(spark.createDataFrame(reqs[2:], schema), f"{run}/in/p1")
    run_until_drained(slookups.start_lookup_stream(spark, src, st, items, ckpt, out))
    run_until_drained(slookups.start_lookup_stream(spark, src, st, items, ckpt, out))
    got = {r.request_id: r.status for r in slookups.answers_from_stream(spark, out).collect()}
    assert got == {1: 200, 2: 404, 3: 400, 4: 400, 5: 404}
    batch = lookup.serve_requests(spark.createDataFrame(reqs, schema), items).select("request_id", "status", "item")
    assert _rows(slookups.answers_from_stream(spark, out)) == _rows(batch)
    assert slookups.answers_from_stream(spark, out).groupBy("request_id").count().filter(F.col("count") > 1).count() == 0


def test_replayed_export_batch_is_harmless(spark):
    import os

    run = session.new_run_dir(spark, "test_replay")
    schema = "input_file string, line_no bigint, line string"
    rows = [("s3a://b/r/x_json/f1.gz", 1, '{"k": "a", "v": 1}'), ("s3a://b/r/x_json/f1.gz", 2, "not json")]
    events = spark.createDataFrame([("b", "r/x_json/f1.gz", "x", "k")],
                                   "s3_bucket string, input_file string, insight_name string, dynamo_key string")
    served = spark.createDataFrame([], "insight_name string, item_key string, item string, written_at timestamp_ntz")
    src, out, ckpt = f"{run}/in/*/*.parquet", f"{run}/out", f"{run}/ckpt"
    st = spark.createDataFrame([], schema).schema
    _arrive(spark.createDataFrame(rows, schema), f"{run}/in/p0")
    run_until_drained(sexports.start_export_load_stream(spark, src, st, events, ckpt, out))
    before = _rows(sexports.store_from_stream(spark, out, served))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    # Forget that the last batch committed, as after a stop between its write
    # and its commit; the restart runs that batch again.
    commits = ckpt.replace("file:", "") + "/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_until_drained(sexports.start_export_load_stream(spark, src, st, events, ckpt, out))
    assert os.path.exists(os.path.join(commits, str(last)))
    assert _rows(sexports.store_from_stream(spark, out, served)) == before
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantined
