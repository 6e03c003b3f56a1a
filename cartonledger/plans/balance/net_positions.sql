-- uses: allocation_balance
WITH netted AS (
    SELECT week_start, leader, location, sku, count(*) AS sheets, sum(sat) AS sat, sum(wed) AS wed,
           min(additional) AS additional, min(sold) AS sold, sum(total) AS reported_total
    FROM allocation_balance
    GROUP BY ALL
)
SELECT * EXCLUDE (sold, reported_total),
       sat + wed + additional AS allocated, sold, allocated - sold AS remaining, reported_total
FROM netted
