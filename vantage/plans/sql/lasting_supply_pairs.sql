-- Customers and suppliers that traded with each other in both years.
WITH trades AS (
  SELECT o_custkey, l_suppkey, YEAR(o_orderdate) AS year
  FROM orders
  JOIN lineitem ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL
)
SELECT o_custkey, l_suppkey FROM trades WHERE year = {year_a}
INTERSECT
SELECT o_custkey, l_suppkey FROM trades WHERE year = {year_b}
