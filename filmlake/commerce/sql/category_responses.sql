SELECT request_id, method, category_id, succeeded, stored.name FROM ${category_states}
