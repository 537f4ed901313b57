SELECT search_text, p_partkey AS product_id, p_name AS product_name, p_retailprice AS unit_price
FROM (VALUES ('red'), ('Red'), ('l r'), ('get'), ('%')) AS asked(search_text)
JOIN part ON contains(p_name, search_text)
