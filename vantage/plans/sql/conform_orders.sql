-- Order key, customer, total and date, bound by position to a declared list.
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM orders
