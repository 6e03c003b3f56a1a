-- uses: leader_columns paired_sheets
SELECT sheet_id, leader, col_idx, header,
       concat_ws(' ', location, leader, if(batch = 'sat', 'Sat/周六', 'Wed/周三')) AS label
FROM leader_columns
JOIN paired_sheets USING (sheet_id)
