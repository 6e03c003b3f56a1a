-- uses: credited_grants
SELECT week_start, leader, location, sku, granted_at, cartons,
       count(*) AS entries, min(entry_id) AS first_entry_id, sum(cartons) - min(cartons) AS overcount
FROM credited_grants
WHERE cartons <> 0 AND granted_at IS NOT NULL
GROUP BY ALL
HAVING entries > 1
