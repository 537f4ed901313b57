SELECT category_id, stored.name, stored.description, stored.changed_by
FROM ${category_states}
QUALIFY step = max(step) OVER (PARTITION BY category_id) AND stored IS NOT NULL
