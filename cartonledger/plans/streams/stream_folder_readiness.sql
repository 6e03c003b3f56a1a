WITH inputs AS (
    SELECT file_id, folder, kind, version, uploaded_at,
           count(DISTINCT kind) OVER (PARTITION BY folder ORDER BY uploaded_at) AS kinds_so_far
    FROM workbooks
    WHERE kind IN ('sat', 'wed', 'additional', 'sales', 'roster')
), marked AS (
    SELECT *, min(uploaded_at) FILTER (kinds_so_far = 5) OVER (PARTITION BY folder) AS ready_at,
           NOT EXISTS (
               SELECT 1
               FROM inputs AS e
               WHERE e.folder = i.folder AND e.kind = i.kind AND e.uploaded_at < i.uploaded_at
                 AND (e.version, e.file_id) > (i.version, i.file_id)
           ) AS outranks
    FROM inputs AS i
)
SELECT folder, count(*) AS uploads, count(DISTINCT kind)::INT AS kinds, ready_at,
       count(*) FILTER (outranks AND uploaded_at > ready_at) AS reruns
FROM marked
GROUP BY ALL
