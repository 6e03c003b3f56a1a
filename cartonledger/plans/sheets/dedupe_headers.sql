-- uses: lower_headers normalize_headers
SELECT sheet_id, col_idx, name, header
FROM lower_headers
JOIN normalize_headers USING (sheet_id, col_idx)
WHERE header <> name
