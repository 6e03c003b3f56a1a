-- uses: order_report allocated_by_leader additional_by_leader sold_by_leader
WITH figures AS (
    SELECT week_start, leader, product_line, sku, location, flavor,
           coalesce(sat, 0) AS sat, coalesce(wed, 0) AS wed,
           coalesce(additional, 0) AS additional, coalesce(sold, 0) AS sold
    FROM (SELECT * FROM order_report, leaders, (VALUES ('ca'), ('tx')) AS locations (location))
    LEFT JOIN allocated_by_leader USING (week_start, leader, product_line, sku, location)
    LEFT JOIN additional_by_leader USING (week_start, leader, location, sku)
    LEFT JOIN sold_by_leader USING (week_start, leader, location, sku)
)
SELECT *, sat + wed + additional - sold AS total FROM figures
