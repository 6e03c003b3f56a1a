-- uses: align_columns
SELECT sheet_id, leader, col_idx, header,
       if(position >= min(position) FILTER (header LIKE '%.1') OVER claimed, 'tx', 'ca') AS location
FROM align_columns
JOIN leaders ON starts_with(header, leader)
WINDOW claimed AS (PARTITION BY sheet_id, leader)
QUALIFY col_idx IS NOT NULL
