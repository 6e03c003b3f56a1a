-- uses: net_positions
SELECT week_start, leader, (row_number() OVER (team_week ORDER BY remaining, sku, location))::INT AS rank,
       location, sku, allocated, sold, -remaining AS shortfall, remaining / sum(remaining) OVER team_week AS share
FROM net_positions
WHERE remaining < 0
WINDOW team_week AS (PARTITION BY week_start, leader)
QUALIFY rank <= 10
