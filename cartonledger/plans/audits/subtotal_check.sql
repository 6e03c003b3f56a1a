-- uses: headed_cells sheet_sku_rows leader_columns
WITH subtotals AS (
    SELECT sheet_id, max(row_idx) AS row_idx
    FROM headed_cells
    WHERE header = 'sku' AND lower(value) IN ('subtotal', '合计')
    GROUP BY ALL
), above AS (
    SELECT sheet_id, col_idx, sum(number) AS summed
    FROM (SELECT * FROM headed_cells JOIN sheet_sku_rows USING (sheet_id, row_idx)) AS cells
    JOIN subtotals USING (sheet_id)
    WHERE cells.row_idx < subtotals.row_idx
    GROUP BY ALL
)
SELECT sheet_id, col_idx, claimed.header, number AS stated, coalesce(summed, 0) AS computed,
       coalesce(abs(stated - computed) <= 0.000001, false) AS agrees
FROM (SELECT DISTINCT sheet_id, col_idx, header FROM leader_columns) AS claimed
JOIN subtotals USING (sheet_id)
LEFT JOIN headed_cells USING (sheet_id, row_idx, col_idx)
LEFT JOIN above USING (sheet_id, col_idx)
