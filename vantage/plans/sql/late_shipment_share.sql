-- Share of order lines shipped more than 90 days after the order, by priority.
SELECT o.o_orderpriority,
       COUNT(*) AS lines,
       CAST(SUM(CASE WHEN l.l_shipdate > o.o_orderdate + INTERVAL '90' DAY THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(SUM(CASE WHEN l.l_shipdate > o.o_orderdate + INTERVAL '90' DAY THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_share
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
GROUP BY o.o_orderpriority
