-- uses: read_order_lines
WITH boxed AS (
    SELECT * FROM read_order_lines WHERE usage_unit = 'box' AND sku IS NOT NULL
), usual AS (
    SELECT DISTINCT ON (sku) sku, pack_size AS usual_pack_size
    FROM boxed
    WHERE pack_size IS NOT NULL
    GROUP BY sku, pack_size
    ORDER BY count(*) DESC, pack_size
)
SELECT sku, usual_pack_size, count(DISTINCT pack_size) AS sizes, count(*) AS box_lines,
       count(*) FILTER (pack_size <> usual_pack_size) AS odd_lines,
       count(*) FILTER (pack_size IS NULL) AS sizeless_lines,
       coalesce(
           sum(TRY_CAST(round_even(usual_pack_size * quantity / 200, 0) AS BIGINT)) FILTER (pack_size IS NULL), 0
       )::DOUBLE AS recovered_cartons
FROM boxed
LEFT JOIN usual USING (sku)
GROUP BY ALL
