-- uses: read_order_lines
SELECT line_id, sales_person, matched_name, team FROM read_order_lines
