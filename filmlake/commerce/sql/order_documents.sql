SELECT o_orderkey AS order_id, o_orderdate AS order_date, o_custkey AS customer_id,
       count(l_orderkey) OVER (PARTITION BY o_orderkey) AS line_count,
       l_partkey AS product_id, p_name AS product_name, p_type AS category_name,
       l_quantity AS quantity, l_extendedprice AS price, l_discount AS discount
FROM orders
LEFT JOIN (SELECT * FROM lineitem JOIN part ON p_partkey = l_partkey WHERE p_type IS NOT NULL) AS lines
  ON l_orderkey = o_orderkey
