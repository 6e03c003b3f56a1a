-- uses: credited_grants
SELECT week_start, leader, location, sku, count(cartons) AS numbers, coalesce(sum(cartons), 0) AS additional
FROM credited_grants
GROUP BY ALL
