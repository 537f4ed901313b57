SELECT category_id, category_name, count(*) AS product_count FROM ${products_by_category} GROUP BY ALL
