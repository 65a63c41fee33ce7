-- Revenue by region and nation with region subtotals and a grand total.
-- level is 0 for a nation row, 1 for a region subtotal, 2 for the grand total.
WITH per_customer AS (
  SELECT o_custkey,
         COUNT(*) AS orders,
         SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS revenue
  FROM orders
  WHERE o_custkey IS NOT NULL
  GROUP BY o_custkey
)
SELECT r.r_name,
       n.n_name,
       CAST(GROUPING(r.r_name) + GROUPING(n.n_name) AS INT) AS level,
       SUM(p.orders) AS orders,
       SUM(p.revenue) AS revenue
FROM per_customer p
JOIN customer c ON p.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY GROUPING SETS ((r.r_name, n.n_name), (r.r_name), ())
