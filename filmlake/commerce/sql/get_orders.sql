SELECT * FROM ${order_documents} WHERE order_id IN (SELECT id FROM ${reads_by_id} WHERE route = '/api/orders')
