-- Order count and revenue by nation. Orders are summed per customer first, so
-- the join with customer and nation sees one row per customer instead of one
-- row per order, and a customer with very many orders is combined map-side.
WITH per_customer AS (
  SELECT o_custkey,
         COUNT(*) AS orders,
         SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS revenue
  FROM orders
  WHERE o_custkey IS NOT NULL
  GROUP BY o_custkey
)
SELECT n.n_name AS nation,
       SUM(p.orders) AS orders,
       SUM(p.revenue) AS revenue
FROM per_customer p
JOIN customer c ON p.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name
