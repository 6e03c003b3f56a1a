-- uses: sold_by_leader
WITH filled AS (
    SELECT location, sku, week_start, coalesce(sum(sold), 0) AS sold
    FROM (SELECT location, sku, min(week_start) AS first_week FROM sold_by_leader GROUP BY ALL)
    JOIN (SELECT DISTINCT week_start FROM sales_orders) ON week_start >= first_week
    LEFT JOIN sold_by_leader USING (location, sku, week_start)
    GROUP BY ALL
)
SELECT *, sold - lag(sold) OVER series AS change, avg(sold) OVER (series ROWS 3 PRECEDING) AS average_4
FROM filled
WINDOW series AS (PARTITION BY location, sku ORDER BY week_start)
