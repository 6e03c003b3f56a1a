-- Unicode digits come in runs of ten, so a digit's value follows from how many digits precede its code point.
WITH names AS (
    SELECT item_name, count(*) AS lines,
           regexp_extract(item_name, '(\p{Nd}+)[\p{Z}\t-\r\x1c-\x1f\x85]+[bB][aA][rR]', 1) AS digits
    FROM sales_orders
    GROUP BY item_name
)
SELECT item_name, lines,
       CASE WHEN digits <> '' THEN TRY_CAST(array_to_string([
           (list_position([
               regexp_matches(chr(greatest(unicode(digit) - back, 1)::INT), '\p{Nd}') FOR back IN range(1, 52)
           ], false) - 1) % 10
           FOR digit IN string_split(digits, '')
       ], '') AS BIGINT) END AS pack_size
FROM names
