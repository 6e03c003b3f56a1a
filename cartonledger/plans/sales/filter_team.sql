-- uses: read_order_lines
SELECT line_id, sales_person, leader FROM read_order_lines JOIN leaders ON team = leader
