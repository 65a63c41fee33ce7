-- Customers with an order in year {year_a} and none in year {year_b}.
SELECT lapsed.c_custkey, c.c_name
FROM (
  SELECT o_custkey AS c_custkey FROM orders
  WHERE o_custkey IS NOT NULL AND YEAR(o_orderdate) = {year_a}
  EXCEPT
  SELECT o_custkey FROM orders
  WHERE o_custkey IS NOT NULL AND YEAR(o_orderdate) = {year_b}
) lapsed
LEFT JOIN customer c ON lapsed.c_custkey = c.c_custkey
