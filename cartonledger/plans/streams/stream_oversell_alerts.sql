-- uses: credited_lines net_positions
WITH steps AS (
    SELECT week_start, leader, location, sku, received_at, allocated,
           sum(coalesce(sum(cartons), 0)) OVER arrivals AS sold_so_far
    FROM credited_lines
    JOIN net_positions USING (week_start, leader, location, sku)
    GROUP BY week_start, leader, location, sku, received_at, allocated
    WINDOW arrivals AS (PARTITION BY week_start, leader, location, sku ORDER BY received_at)
)
SELECT *
FROM steps
WINDOW arrivals AS (PARTITION BY week_start, leader, location, sku ORDER BY received_at)
QUALIFY sold_so_far > allocated AND NOT lag(sold_so_far > allocated, 1, false) OVER arrivals
