-- uses: filter_sku_prefix
SELECT week_start, batch, product_line, sku, leader, location, qty,
       coalesce(sum(qty) OVER same_cell, 0) AS sku_qty, count(*) OVER same_cell AS sku_rows
FROM filter_sku_prefix
WINDOW same_cell AS (PARTITION BY week_start, batch, product_line, sku, leader, location)
