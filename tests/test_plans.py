"""Physical plans: work stays on the JVM, scans read only needed columns."""

import inspect
import re

import pytest

from vantage.plans import jobs, saved
from vantage.sources.tables import register_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if not n.startswith("_") and f.__module__ == jobs.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_stage(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned(spark, sf0001):
    register_tables(spark, sf0001, ("orders", "lineitem"))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", _plan(spark.sql(saved.saved_sql("late_shipment_share"))))
    columns = sorted(re.sub(r"#\d+L?", "", scan) for scan in scans)
    assert columns == ["l_orderkey,l_shipdate", "o_orderkey,o_orderdate,o_orderpriority"]
    plan = _plan(jobs.serve_lookup_requests(spark, sf0001))
    assert "written_at" not in plan
