-- uses: net_positions
WITH demands AS (
    SELECT week_start, location, sku, leader, greatest(sum(allocated) OVER teams, 0) AS pool, sold AS demand,
           list(sold) FILTER (sold > 0) OVER teams AS all_demands
    FROM net_positions
    WINDOW teams AS (PARTITION BY week_start, location, sku)
), marked AS (
    SELECT *, list_sum([least(other, demand) FOR other IN all_demands]) <= pool AS met
    FROM demands
    WHERE demand > 0 AND list_sum(all_demands) > pool
)
SELECT week_start, location, sku, leader, pool, demand,
       (pool - sum(if(met, demand, 0)) OVER teams) / count(*) FILTER (NOT met) OVER teams AS level,
       least(demand, level) AS granted
FROM marked
WINDOW teams AS (PARTITION BY week_start, location, sku)
