-- uses: credited_grants credited_lines allocation_balance
WITH late AS (
    SELECT week_start, leader, location, sku,
           coalesce(sum(granted), 0) AS late_additional, coalesce(sum(cartons), 0) AS late_sold
    FROM (
        SELECT week_start, leader, location, sku, cartons AS granted, granted_at AS came_at FROM credited_grants
        UNION ALL BY NAME
        SELECT week_start, leader, location, sku, cartons, received_at AS came_at FROM credited_lines
    )
    WHERE came_at >= week_start + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT week_start, leader, product_line, sku, location, total - late_additional + late_sold AS total_at_close,
       late_additional, late_sold, total, total < 0 AND total_at_close >= 0 AS newly_oversold
FROM allocation_balance
JOIN late USING (week_start, leader, location, sku)
WHERE late_additional <> 0 OR late_sold <> 0
