-- Orders and spend of each customer.
SELECT o_custkey AS custkey,
       COUNT(*) AS orders,
       SUM(COALESCE(CAST(o_totalprice AS DECIMAL(18,2)), 0)) AS spend
FROM orders
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
