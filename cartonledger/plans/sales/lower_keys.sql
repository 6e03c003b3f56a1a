-- uses: read_order_lines
SELECT line_id, team, lower(warehouse) AS warehouse, sku, usage_unit FROM read_order_lines
