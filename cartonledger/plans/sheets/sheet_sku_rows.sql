-- uses: headed_cells
SELECT sheet_id, row_idx, min(value) FILTER (header = 'sku') AS sku, min(value) FILTER (header = 'flavor') AS flavor
FROM headed_cells
GROUP BY ALL
HAVING sku LIKE 'B%' OR sku LIKE 'C%'
