-- uses: paired_sheets sheet_sku_rows unpivot_allocations additional_by_leader sold_by_leader
WITH listed AS (
    SELECT folder, week_start, product_line, sku, min(flavor) FILTER (batch = 'sat') AS flavor
    FROM paired_sheets
    JOIN sheet_sku_rows USING (sheet_id)
    GROUP BY ALL
), allocated AS (
    SELECT folder, week_start, leader, product_line, sku, location,
           sum(qty) FILTER (batch = 'sat') AS sat, sum(qty) FILTER (batch = 'wed') AS wed
    FROM unpivot_allocations
    GROUP BY ALL
), figures AS (
    SELECT folder, week_start, leader, product_line, sku, location, flavor,
           coalesce(sat, 0) AS sat, coalesce(wed, 0) AS wed,
           coalesce(additional, 0) AS additional, coalesce(sold, 0) AS sold
    FROM (SELECT * FROM listed, leaders, (VALUES ('ca'), ('tx')) AS locations (location))
    LEFT JOIN allocated USING (folder, week_start, leader, product_line, sku, location)
    LEFT JOIN additional_by_leader USING (week_start, leader, location, sku)
    LEFT JOIN sold_by_leader USING (week_start, leader, location, sku)
)
SELECT *, sat + wed + additional - sold AS total FROM figures
