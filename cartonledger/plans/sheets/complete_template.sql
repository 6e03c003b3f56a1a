-- uses: missing_columns normalize_headers paired_sheets
WITH absent AS (
    SELECT sheet_id, leader, ord FROM missing_columns JOIN leaders ON header = leader WHERE expected_by = 'leaders'
), spots AS (
    SELECT sheet_id, min(col_idx) - 1 AS spot FROM normalize_headers WHERE header = 'type.1' GROUP BY ALL
), accepted AS (
    SELECT sheet_id, spot
    FROM paired_sheets
    LEFT JOIN spots USING (sheet_id)
    WHERE spot >= 0 OR sheet_id NOT IN (SELECT sheet_id FROM absent)
), placed AS (
    SELECT sheet_id, header, col_idx, col_idx::DOUBLE AS place, 0 AS ord
    FROM accepted JOIN normalize_headers USING (sheet_id)
    UNION ALL SELECT sheet_id, leader, NULL, spot - 0.5, ord FROM accepted JOIN absent USING (sheet_id)
    UNION ALL SELECT sheet_id, leader || '.1', NULL, 'infinity'::DOUBLE, ord FROM accepted JOIN absent USING (sheet_id)
)
SELECT sheet_id, (row_number() OVER (PARTITION BY sheet_id ORDER BY place, ord) - 1)::INT AS position, header, col_idx
FROM placed
