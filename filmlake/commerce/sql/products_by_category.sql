SELECT p_partkey AS product_id, p_name AS product_name, p_retailprice AS unit_price,
       dense_rank() OVER (ORDER BY p_type) AS category_id, p_type AS category_name
FROM part
WHERE p_type IS NOT NULL
