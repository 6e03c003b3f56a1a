-- uses: filter_sku_prefix
SELECT week_start, product_line, count(sku) AS skus,
       count(*) FILTER (batches = ['sat']) AS sat_only,
       count(*) FILTER (batches = ['wed']) AS wed_only,
       count(*) FILTER (len(batches) = 2) AS in_both
FROM (SELECT DISTINCT week_start, product_line FROM allocations)
LEFT JOIN (
    SELECT week_start, product_line, sku, list(DISTINCT batch) AS batches FROM filter_sku_prefix GROUP BY ALL
) USING (week_start, product_line)
GROUP BY ALL
