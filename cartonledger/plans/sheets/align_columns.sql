-- uses: normalize_headers select_sheets
-- Inserts one header per step, first into the Wednesday list and then into the Saturday list.
WITH RECURSIVE own AS (
    SELECT sheet_id, header, min(col_idx) AS col_idx FROM normalize_headers GROUP BY ALL
), lists AS (
    SELECT sheet_id, list(header ORDER BY col_idx) AS headers FROM own GROUP BY ALL
), steps (batch, sheet_id, other_id, target, model, done) AS (
    SELECT 'wed', wed_sheet_id, sat_sheet_id, coalesce(w.headers, []), coalesce(s.headers, []), 0
    FROM select_sheets
    LEFT JOIN lists AS s ON s.sheet_id = sat_sheet_id
    LEFT JOIN lists AS w ON w.sheet_id = wed_sheet_id
    UNION ALL (
        SELECT batch, sheet_id, other_id,
               if(model[done + 1] IN target, target, target[:spot] || [model[done + 1]] || target[spot + 1:]),
               model, done + 1
        FROM (SELECT *, coalesce(list_position(target, model[done]), 0) AS spot FROM steps WHERE done < len(model))
        UNION ALL
        SELECT 'sat', other_id, sheet_id, model, target, 0 FROM steps WHERE batch = 'wed' AND done = len(model)
    )
)
SELECT sheet_id, header, batch, position, col_idx
FROM (
    SELECT sheet_id, batch, unnest(target) AS header, unnest(range(len(target)))::INT AS position
    FROM steps
    WHERE done = len(model) AND sheet_id IS NOT NULL
)
LEFT JOIN own USING (sheet_id, header)
