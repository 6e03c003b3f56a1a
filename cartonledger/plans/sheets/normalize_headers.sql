-- uses: lower_headers
SELECT sheet_id, col_idx, raw_header,
       (row_number() OVER (PARTITION BY sheet_id, name ORDER BY col_idx) - 1)::INT AS repeat_no,
       if(repeat_no = 0, name, name || '.' || repeat_no) AS header
FROM lower_headers
