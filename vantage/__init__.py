"""vantage: maintained, servable tables from saved SQL definitions, on Spark.

A definition is a folder holding a config, a SELECT and a declared column list.
The library finds new and changed definitions by content fingerprint, keeps the
run ledger and dependency readiness as DataFrames, materialises each SELECT into
its declared table, exports results as key-bucketed JSON lines, loads them into
a validated key-value table and answers keyed lookups.

Every operator is a plain ``DataFrame -> DataFrame`` function whose column
names are parameters, so it runs on any table at any scale.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
