-- uses: read_order_lines
SELECT line_id, pack_size, quantity AS boxes, cartons FROM read_order_lines WHERE usage_unit = 'box'
