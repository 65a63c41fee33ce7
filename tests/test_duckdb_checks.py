"""Each query with DuckDB check SQL gives the same rows as that SQL."""

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dirs
from vantage.plans import cycle, duckdb_sql, jobs

CHECKED = {
    name: sql
    for name, sql in duckdb_sql.all_check_sql().items()
    if hasattr(jobs, name) or hasattr(cycle, name)
}


@pytest.mark.parametrize("tables_dir", data_dirs())
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_duckdb(spark, tables_dir, name):
    fn = getattr(jobs, name, None) or getattr(cycle, name)
    got = spark_rows(fn(spark, tables_dir))
    want = duckdb_rows(tables_dir, CHECKED[name])
    only_spark, only_duckdb = diff(got, want)
    assert not only_spark and not only_duckdb, (only_spark, only_duckdb)
