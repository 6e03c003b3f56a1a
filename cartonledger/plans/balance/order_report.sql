-- uses: reported_cells
SELECT week_start, product_line, sku, min(flavor) FILTER (batch = 'sat') AS flavor,
       (row_number() OVER (PARTITION BY week_start, product_line ORDER BY sku))::INT AS row_no
FROM reported_cells
GROUP BY week_start, product_line, sku
