-- uses: net_positions sold_by_leader
-- Each position with its team's sales in the four weeks before, at least 0.
SELECT p.week_start, location, sku, leader, sat, allocated, greatest(coalesce(sum(s.sold), 0), 0) AS recent
FROM net_positions AS p
LEFT JOIN (
    SELECT leader, location, sku, sold, week_start + unnest(range(1, 29))::INT AS week_start FROM sold_by_leader
) AS s USING (week_start, leader, location, sku)
GROUP BY ALL
