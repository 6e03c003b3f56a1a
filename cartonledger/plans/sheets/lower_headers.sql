SELECT sheet_id, col_idx, value AS raw_header, coalesce(nullif(lower(value), ''), 'unnamed: ' || col_idx) AS name
FROM (
    SELECT sheet_id, unnest(range(max(col_idx) + 1))::INT AS col_idx
    FROM sheet_cells
    WHERE value IS NOT NULL
    GROUP BY sheet_id
)
LEFT JOIN (SELECT * FROM sheet_cells WHERE row_idx = 1) USING (sheet_id, col_idx)
