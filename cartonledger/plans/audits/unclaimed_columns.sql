-- uses: paired_sheets sheet_sku_rows headed_cells leader_columns
SELECT header, count(DISTINCT folder) AS folders, count(DISTINCT sheet_id) AS sheets, count(*) AS cells,
       sum(number) AS qty, max(week_start) AS last_week
FROM paired_sheets
JOIN sheet_sku_rows USING (sheet_id)
JOIN headed_cells USING (sheet_id, row_idx)
ANTI JOIN leader_columns USING (sheet_id, col_idx)
WHERE number <> 0
GROUP BY header
