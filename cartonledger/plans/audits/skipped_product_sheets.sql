-- uses: current_sheets sheet_sku_rows paired_sheets normalize_headers
SELECT sheet_id, folder, week_start, batch, sheet, sheet_idx, count(*) AS sku_rows,
       CASE WHEN batch = 'wed' THEN 'no_saturday_partner' WHEN sheet_idx < 4 THEN 'too_early' ELSE 'too_late' END
           AS reason
FROM current_sheets
JOIN sheet_sku_rows USING (sheet_id)
ANTI JOIN paired_sheets USING (sheet_id)
WHERE sheet_id IN (
    SELECT sheet_id FROM normalize_headers GROUP BY ALL HAVING list_has_all(list(header), ['sku', 'flavor', 'type'])
)
GROUP BY ALL
