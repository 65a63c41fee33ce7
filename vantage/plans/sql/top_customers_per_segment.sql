-- The three customers with the highest account balance in each market segment.
-- The row_number filter lets Spark keep a partial top 3 per task before the
-- shuffle, so a large segment never sorts all its customers in one task.
SELECT segment, rank, c_custkey, c_acctbal
FROM (
  SELECT c_mktsegment AS segment,
         CAST(ROW_NUMBER() OVER (PARTITION BY c_mktsegment
                                 ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC) AS INT) AS rank,
         c_custkey,
         c_acctbal
  FROM customer
) ranked
WHERE rank <= 3
