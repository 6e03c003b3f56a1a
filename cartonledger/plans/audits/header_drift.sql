-- uses: select_sheets normalize_headers
WITH steps AS (
    SELECT folder, product_line, newer.week_start, older.week_start AS previous_week,
           newer.sat_sheet_id AS new_id, older.sat_sheet_id AS old_id
    FROM select_sheets AS newer
    JOIN select_sheets AS older USING (folder, product_line)
    WHERE older.week_start < newer.week_start
    QUALIFY older.week_start = max(older.week_start) OVER (PARTITION BY new_id)
), sides AS (
    SELECT *, 'added' AS change, new_id AS sheet_id, old_id AS other_id FROM steps
    UNION ALL SELECT *, 'removed', old_id, new_id FROM steps
)
SELECT folder, product_line, week_start, own.header, previous_week, change, min(own.col_idx) AS col_idx
FROM sides
JOIN normalize_headers AS own USING (sheet_id)
ANTI JOIN normalize_headers AS other ON other.sheet_id = other_id AND other.header = own.header
GROUP BY ALL
