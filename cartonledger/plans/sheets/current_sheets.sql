SELECT folder, week_start, batch, form_sheets.*
FROM (SELECT DISTINCT ON (folder, week_start, batch) * FROM forms ORDER BY version DESC, form_id DESC)
JOIN form_sheets USING (form_id)
