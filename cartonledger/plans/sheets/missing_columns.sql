-- uses: paired_sheets normalize_headers
SELECT *
FROM (
    SELECT p.sheet_id, 'other_batch' AS expected_by, header, batch, product_line
    FROM paired_sheets AS p
    JOIN normalize_headers AS h ON h.sheet_id = p.partner_id
    UNION
    SELECT sheet_id, 'leaders', leader, batch, product_line FROM paired_sheets, leaders
)
ANTI JOIN normalize_headers USING (sheet_id, header)
