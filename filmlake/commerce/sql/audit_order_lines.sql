SELECT l_orderkey AS order_id, l_partkey AS product_id, count(*) AS line_count,
       o_orderkey IS NULL AS missing_order, p_partkey IS NULL AS missing_product,
       p_partkey IS NOT NULL AND p_type IS NULL AS missing_category
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN part ON p_partkey = l_partkey
GROUP BY ALL
HAVING line_count > 1 OR missing_order OR missing_product OR missing_category
