-- uses: credited_grants credited_lines net_positions
WITH events AS (
    SELECT week_start, leader, location, sku, granted_at::DATE - week_start AS offset_days, cartons FROM credited_grants
    UNION ALL
    SELECT week_start, leader, location, sku, ordered_at::DATE - week_start, -cartons FROM credited_lines
), stocks AS (
    SELECT week_start, leader, location, sku, remaining, day,
           sat + if(day >= 3, wed, 0) + coalesce(sum(cartons) FILTER (offset_days <= day OR day = 6), 0) AS stock
    FROM (SELECT * FROM net_positions, range(7) AS days (day))
    LEFT JOIN events USING (week_start, leader, location, sku)
    GROUP BY week_start, leader, location, sku, remaining, day, sat, wed
)
SELECT week_start, leader, location, sku, min(day)::INT AS first_short_day, count(*)::INT AS short_days,
       min(stock) AS lowest_stock, remaining
FROM stocks
WHERE stock < 0
GROUP BY ALL
