-- uses: read_order_lines
SELECT line_id, pack_size,
       if(usage_unit = 'box', 'carton', usage_unit) AS usage_unit,
       if(usage_unit = 'box', cartons, quantity) AS quantity
FROM read_order_lines
