SELECT request_id, products.*
FROM ${reads_by_id} AS reads
JOIN ${products_by_category} AS products ON product_id = id
WHERE route = '/api/products'
