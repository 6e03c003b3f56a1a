-- uses: credited_lines
SELECT line_id, week_start, leader, location, sku, cartons FROM credited_lines
