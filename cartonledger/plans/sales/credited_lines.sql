-- uses: read_order_lines
SELECT read_order_lines.*, leader
FROM read_order_lines
JOIN leaders ON team = leader
WHERE sku IS NOT NULL AND location IS NOT NULL AND usage_unit IN ('box', 'carton')
