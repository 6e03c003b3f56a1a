SELECT * REPLACE (coalesce(qty, 0) AS qty) FROM allocations
