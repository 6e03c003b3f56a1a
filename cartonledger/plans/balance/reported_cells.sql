-- uses: filter_sku_prefix
-- The SKU cells of the product lines that have a Saturday sheet.
SELECT *
FROM filter_sku_prefix
SEMI JOIN (SELECT * FROM allocations WHERE batch = 'sat') USING (week_start, product_line)
