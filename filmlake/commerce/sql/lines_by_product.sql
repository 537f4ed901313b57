SELECT product_id, product_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity) AS total_quantity, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ${lines_by_order}
GROUP BY product_id, product_name
