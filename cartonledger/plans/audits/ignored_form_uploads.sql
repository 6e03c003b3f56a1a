SELECT folder, week_start, batch, latest.uploaded_at, latest.version, latest.form_id, latest.file_name,
       used.version AS used_version, used.form_id AS used_form_id
FROM (
    SELECT DISTINCT ON (folder, week_start, batch) * FROM forms ORDER BY uploaded_at DESC, version DESC, form_id DESC
) AS latest
JOIN (SELECT DISTINCT ON (folder, week_start, batch) * FROM forms ORDER BY version DESC, form_id DESC) AS used
    USING (folder, week_start, batch)
WHERE latest.uploaded_at > used.uploaded_at
