-- uses: net_positions
WITH RECURSIVE oversold AS (
    SELECT leader, location, sku, week_start, remaining FROM net_positions WHERE remaining < 0
), streaks AS (
    SELECT *, week_start AS first_week
    FROM oversold
    ANTI JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM oversold) USING (leader, location, sku, week_start)
    UNION ALL
    SELECT oversold.*, first_week
    FROM oversold
    JOIN streaks USING (leader, location, sku)
    WHERE oversold.week_start = streaks.week_start + 7
)
SELECT leader, location, sku, first_week, max(week_start) AS last_week, count(*) AS weeks,
       sum(-remaining) AS shortfall, first(week_start ORDER BY remaining, week_start) AS worst_week
FROM streaks
GROUP BY ALL
HAVING weeks >= 2
