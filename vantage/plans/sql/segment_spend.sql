-- Spend by market segment, from the stored result customer_spend.
SELECT c_mktsegment AS segment,
       COUNT(*) AS customers,
       SUM(orders) AS orders,
       SUM(spend) AS spend
FROM customer_spend
JOIN customer ON custkey = c_custkey
GROUP BY c_mktsegment
