-- Orders and revenue by year, priority and market segment, with every subtotal.
SELECT year AS order_year,
       priority,
       segment,
       GROUPING(year) = 1 AS all_years,
       GROUPING(priority) = 1 AS all_priorities,
       GROUPING(segment) = 1 AS all_segments,
       COUNT(*) AS orders,
       SUM(price) AS revenue
FROM (
  SELECT YEAR(o_orderdate) AS year,
         o_orderpriority AS priority,
         c_mktsegment AS segment,
         CAST(o_totalprice AS DECIMAL(18,2)) AS price
  FROM orders
  JOIN customer ON o_custkey = c_custkey
)
GROUP BY CUBE (year, priority, segment)
