-- uses: paired_sheets sheet_sku_rows leader_columns headed_cells
SELECT sheet_id, row_idx, col_idx, leader, folder, week_start, batch, product_line, sku, flavor, location,
       value AS raw_value, number AS qty
FROM paired_sheets
JOIN sheet_sku_rows USING (sheet_id)
JOIN leader_columns USING (sheet_id)
LEFT JOIN headed_cells USING (sheet_id, row_idx, col_idx)
