SELECT l_orderkey AS order_id, l_partkey AS product_id, l_quantity AS quantity, l_extendedprice AS price,
       l_discount AS discount, o_orderdate AS order_date, o_custkey AS customer_id,
       p_name AS product_name, p_retailprice AS unit_price
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
