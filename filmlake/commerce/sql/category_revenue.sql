SELECT p_type AS category_name, date_trunc('month', o_orderdate)::DATE AS order_month,
       count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
WHERE o_orderdate IS NOT NULL AND p_type IS NOT NULL
GROUP BY ALL
