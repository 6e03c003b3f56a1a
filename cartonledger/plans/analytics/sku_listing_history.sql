-- uses: order_report
WITH RECURSIVE periods AS (
    SELECT product_line, sku, week_start AS first_week, week_start
    FROM order_report
    ANTI JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM order_report) USING (product_line, sku, week_start)
    UNION ALL
    SELECT product_line, sku, first_week, order_report.week_start
    FROM periods
    JOIN order_report USING (product_line, sku)
    WHERE order_report.week_start = periods.week_start + 7
)
SELECT product_line, sku, first_week, max(week_start) AS last_week, count(*) AS weeks,
       max(week_start) = (SELECT max(week_start) FROM allocations) AS is_current
FROM periods
GROUP BY product_line, sku, first_week
