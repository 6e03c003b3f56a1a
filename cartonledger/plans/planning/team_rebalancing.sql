-- uses: net_positions
WITH queued AS (
    SELECT *, sum(abs(remaining)) OVER queue AS stop, stop - abs(remaining) AS start
    FROM net_positions
    WINDOW queue AS (PARTITION BY week_start, location, sku, sign(remaining) ORDER BY abs(remaining) DESC, leader)
)
SELECT week_start, location, sku, giver.leader AS from_leader, taker.leader AS to_leader,
       least(giver.stop, taker.stop) - greatest(giver.start, taker.start) AS cartons
FROM queued AS giver
JOIN queued AS taker USING (week_start, location, sku)
WHERE giver.remaining > 0 AND taker.remaining < 0 AND cartons > 0
