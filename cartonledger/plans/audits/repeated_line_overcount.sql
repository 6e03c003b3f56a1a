-- uses: credited_lines merge_sales_exports sold_by_leader
WITH kept AS (
    SELECT DISTINCT c.*
    FROM credited_lines AS c
    JOIN merge_sales_exports AS m USING (line_id, week_start, sku, sales_person, warehouse, usage_unit, received_at)
    WHERE c.item_name IS NOT DISTINCT FROM m.item_name
      AND c.quantity IS NOT DISTINCT FROM m.quantity
      AND c.ordered_at IS NOT DISTINCT FROM m.ordered_at
)
SELECT week_start, leader, location, sku, lines AS lines_reported, count(line_id) AS lines_latest,
       sold AS sold_reported, coalesce(sum(cartons), 0) AS sold_latest, sold - sold_latest AS overcount
FROM sold_by_leader
LEFT JOIN kept USING (week_start, leader, location, sku)
GROUP BY week_start, leader, location, sku, lines, sold
HAVING lines <> lines_latest
