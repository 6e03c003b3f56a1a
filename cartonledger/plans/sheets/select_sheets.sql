-- uses: current_sheets
SELECT s.sheet_id AS sat_sheet_id, folder, week_start, sheet AS product_line, s.sheet_idx, w.sheet_id AS wed_sheet_id
FROM (SELECT * FROM current_sheets WHERE batch = 'sat' AND sheet_idx BETWEEN 4 AND 15) AS s
LEFT JOIN (SELECT * FROM current_sheets WHERE batch = 'wed') AS w USING (folder, week_start, sheet)
