-- uses: read_order_lines
SELECT warehouse, location,
       CASE WHEN named IN ('ca', 'california', 'calif', '加州') THEN 'ca' WHEN named <> '' THEN 'tx' END AS named_location,
       lines, cartons
FROM (
    SELECT warehouse, location, count(*) AS lines, coalesce(sum(cartons), 0) AS cartons
    FROM read_order_lines
    GROUP BY ALL
), LATERAL (
    SELECT regexp_extract_all(translate(lower(warehouse), 'ａｃｅｆｉｌｎｏｒｓｔｘ', 'acefilnorstx'), '[\p{L}\p{M}]+') AS words
), LATERAL (
    SELECT trim(regexp_extract(
        ' ' || array_to_string(words, ' ') || ' ', ' (ca|california|calif|tx|texas|tex) |加州|德州'
    )) AS named
)
WHERE location IS DISTINCT FROM named_location
