-- uses: current_sheets
SELECT folder, week_start, sheet, if(batch = 'sat', 'wed', 'sat') AS missing_in, sheet_idx,
       NOT EXISTS (
           SELECT 1 FROM forms AS f WHERE f.folder = s.folder AND f.week_start = s.week_start AND f.batch <> s.batch
       ) AS form_absent
FROM current_sheets AS s
QUALIFY count(*) OVER (PARTITION BY folder, week_start, sheet) = 1
