-- uses: read_order_lines
SELECT line_id, warehouse, location FROM read_order_lines WHERE location IS NOT NULL
