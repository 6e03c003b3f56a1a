-- uses: net_positions sold_by_leader
SELECT leader, location, sku, last_sold_week, max(week_start) AS last_allocated_week,
       count(*) AS idle_weeks, sum(allocated) AS idle_cartons
FROM net_positions
LEFT JOIN (
    SELECT leader, location, sku, max(week_start) AS last_sold_week FROM sold_by_leader WHERE sold > 0 GROUP BY ALL
) USING (leader, location, sku)
WHERE allocated > 0 AND coalesce(week_start > last_sold_week, true)
GROUP BY ALL
HAVING idle_weeks >= 3
