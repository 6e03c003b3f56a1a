-- uses: select_sheets
-- Each selected sheet with its partner in the other batch.
SELECT sat_sheet_id AS sheet_id, wed_sheet_id AS partner_id, folder, week_start, 'sat' AS batch, product_line
FROM select_sheets
UNION ALL
SELECT wed_sheet_id, sat_sheet_id, folder, week_start, 'wed', product_line
FROM select_sheets
WHERE wed_sheet_id IS NOT NULL
