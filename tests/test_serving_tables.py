"""Serving projections, lookups, result tables and approximate statistics."""

import decimal
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vantage import session
from vantage.operators import serving, sketches, tables
from vantage.plans import jobs


def _py_exact(x, width):
    if x is None:
        return None, False
    if math.isnan(x) or math.isinf(x):
        return None, True
    text = str(np.float32(x)) if width == "float" else repr(float(x))
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        d = Decimal(text)
        if d != d.quantize(Decimal("1e-12")) or abs(d) >= Decimal(10) ** 26:
            return None, True
        return d.quantize(Decimal("1e-12")), False


def test_exact_decimals_small(spark):
    df = spark.createDataFrame([(0.1, 0.1, [1.5, 2.25], (1e-13, 1.0)), (None, float("nan"), None, None)],
                               "f float, d double, scores array<double>, geo struct<lat:double,lon:double>")
    rows = serving.exact_decimals(df).collect()
    assert rows[0].f == Decimal("0.1") and rows[0].d == Decimal("0.1")
    assert rows[0].scores == [Decimal("1.5"), Decimal("2.25")]
    assert rows[0].geo.lat is None and rows[0].rejected is True
    assert rows[1].f is None and rows[1].d is None and rows[1].rejected is True


def test_exact_decimals_match_python(spark, sf001):
    got = jobs.exact_decimal_rows(spark, sf001).select("f", "d", "rejected").collect()
    src = pq.read_table(f"{sf001}/insight_rows.parquet", columns=["f", "d", "scores", "geo"]).to_pylist()
    assert len(got) == len(src)
    want = []
    for row in src:
        f, d, scores, geo = row["f"], row["d"], row["scores"], row["geo"]
        ef, bf = _py_exact(f, "float")
        ed, bd = _py_exact(d, "double")
        bad = bf or bd
        for s in (scores if scores is not None else []):
            bad |= _py_exact(s, "double")[1]
        if geo is not None:
            bad |= _py_exact(geo["lat"], "double")[1] or _py_exact(geo["lon"], "double")[1]
        want.append((ef, ed, bad))
    def unsigned_zero(row):
        return tuple(Decimal(0) if isinstance(v, Decimal) and v == 0 else v for v in row)

    assert sorted(map(repr, map(unsigned_zero, want))) == sorted(map(repr, (unsigned_zero(r) for r in got)))


def test_lookup_first_row_is_smallest_match(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/insight_rows.parquet")
    got = jobs.lookup_first_row(spark, sf001).collect()
    matches = rows.filter(F.col("k") == "UNASSIGNED")
    assert len(got) == 1 and got[0].k == "UNASSIGNED"
    smallest = matches.orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns if c != "k"]).first()
    assert tuple(got[0]) == tuple(smallest)
    # A quote-injection value is plain text and matches nothing.
    assert serving.lookup_first(rows, "k", "x' OR '1'='1").count() == 0


def test_lookup_filter_reaches_scan(spark, sf001):
    plan = jobs.lookup_first_row(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), EqualTo(k,UNASSIGNED)]" in plan


def test_stringified_rows(spark):
    df = spark.createDataFrame([("a", 1, None, 0.5, ["x"], (1.0, 2.0))],
                               "k string, i int, m decimal(18,2), d double, a array<string>, "
                               "geo struct<lat:double,lon:double>")
    v = serving.stringify_rows(df).first().values
    assert v == {"k": "a", "i": "1", "m": None, "d": "0.5", "a": '["x"]', "geo": '{"lat":1.0,"lon":2.0}'}


def test_conform_schema_binds_by_position(spark):
    out = tables.conform_schema(spark.sql("SELECT 1 AS b, 2 AS a"), "a int,\nb int\n")
    assert out.columns == ["a", "b"] and tuple(out.first()) == (1, 2)
    with pytest.raises(ValueError):
        tables.conform_schema(spark.sql("SELECT 1 AS a"), "a int, b int")


def test_replace_and_append(spark):
    target = session.new_run_dir(spark, "test_tables") + "/t"
    v1 = tables.write_version(spark.createDataFrame([(1,), (2,)], "x int"), target)
    tables.replace_table(spark.createDataFrame([(3,)], "x int"), target, drop=(v1,))
    assert [r.x for r in tables.read_table(spark, target).collect()] == [3]
    assert len(tables.committed_versions(spark, target)) == 1
    tables.append_rows(spark.createDataFrame([(3,), (4,)], "x int"), target)
    assert sorted(r.x for r in tables.read_table(spark, target).collect()) == [3, 3, 4]


def test_quantiles_within_rank_error(spark, sf001):
    d = pd.read_parquet(f"{sf001}/insight_rows.parquet", columns=["d"]).d
    vals = np.sort(d[np.isfinite(d)].to_numpy())
    n = len(vals)
    for r in jobs.approx_result_quantiles(spark, sf001).collect():
        target = math.ceil(r.p * n)
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_keys(spark, sf001):
    k = pd.read_parquet(f"{sf001}/insight_rows.parquet", columns=["k"]).k
    counts = k.value_counts(dropna=False)
    n = len(k)
    got = {r.k: r.est_rows for r in jobs.approx_heavy_keys(spark, sf001).collect()}
    must = {key for key, c in counts.items() if c >= 0.01 * n}
    assert {None if pd.isna(x) else x for x in must} <= set(got)
    for key, est in got.items():
        true = counts[key] if key is not None else k.isna().sum()
        assert true >= 0.005 * n and abs(est - true) <= 0.005 * n


def test_approx_distinct_exact_below_threshold(spark):
    df = spark.createDataFrame([("g", str(i % 700)) for i in range(3000)], "insight_name string, item_key string")
    assert sketches.approx_distinct(df, "insight_name", "item_key").first().est_keys == 700
