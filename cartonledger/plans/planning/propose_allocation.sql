-- uses: recent_sales
WITH weighted AS (
    SELECT *, floor(sum(sat) OVER teams) AS pool, if(sum(recent) OVER teams = 0, 1, recent) AS weight
    FROM recent_sales
    JOIN leaders USING (leader)
    WINDOW teams AS (PARTITION BY week_start, location, sku)
    QUALIFY pool > 0
), shared AS (
    SELECT *, floor(pool * weight / sum(weight) OVER teams) AS whole,
           pool * weight - whole * sum(weight) OVER teams AS remainder
    FROM weighted
    WINDOW teams AS (PARTITION BY week_start, location, sku)
)
SELECT week_start, location, sku, leader, sat, weight,
       (whole + (row_number() OVER (teams ORDER BY remainder DESC, ord) <= pool - sum(whole) OVER teams)::INT)::BIGINT
           AS proposed
FROM shared
WINDOW teams AS (PARTITION BY week_start, location, sku)
