-- uses: sheet_sku_rows headed_cells
WITH versions AS (
    SELECT list(form_id ORDER BY version DESC, form_id DESC) AS ids
    FROM forms
    GROUP BY folder, week_start, batch
    HAVING count(*) > 1
), sides AS (
    SELECT ids[1] AS form_id, ids[2] AS previous_form_id, unnest(ids[:2]) AS upload FROM versions
)
SELECT sides.form_id, sheet, sku, header, previous_form_id,
       coalesce(sum(number ORDER BY number) FILTER (upload = previous_form_id), 0) AS qty_before,
       coalesce(sum(number ORDER BY number) FILTER (upload <> previous_form_id), 0) AS qty_after
FROM sides
JOIN form_sheets ON form_sheets.form_id = upload
JOIN sheet_sku_rows USING (sheet_id)
JOIN headed_cells USING (sheet_id, row_idx)
SEMI JOIN leaders ON starts_with(header, leader)
GROUP BY ALL
HAVING qty_before <> qty_after
