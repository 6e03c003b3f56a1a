-- Every text in a grant or on a sheet that counts as a number.
SELECT raw_value, TRY_CAST(trim(raw_value, E' \t\n\r\f' || chr(11)) AS DOUBLE) AS number
FROM (
    SELECT ca_allo AS raw_value FROM additional
    UNION SELECT tx_allo FROM additional
    UNION SELECT value FROM sheet_cells
)
WHERE regexp_full_match(raw_value, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
  AND isfinite(number)
