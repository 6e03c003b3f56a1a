-- uses: net_positions
SELECT week_start, leader, sku, giver.location AS from_location, taker.location AS to_location,
       least(giver.remaining, -taker.remaining) AS cartons,
       giver.remaining - cartons AS from_after, taker.remaining + cartons AS to_after
FROM net_positions AS giver
JOIN net_positions AS taker USING (week_start, leader, sku)
WHERE giver.remaining > 0 AND taker.remaining < 0
