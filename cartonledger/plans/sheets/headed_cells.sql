-- uses: normalize_headers typed_numbers
-- The cells below the header row of every sheet, with their header and their number.
SELECT sheet_id, row_idx, col_idx, header, value, number
FROM sheet_cells
JOIN normalize_headers USING (sheet_id, col_idx)
LEFT JOIN typed_numbers ON raw_value = value
WHERE row_idx >= 2
