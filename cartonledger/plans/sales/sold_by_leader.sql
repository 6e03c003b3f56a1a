-- uses: credited_lines
SELECT week_start, leader, location, sku, count(*) AS lines, coalesce(sum(cartons), 0) AS sold
FROM credited_lines
GROUP BY ALL
