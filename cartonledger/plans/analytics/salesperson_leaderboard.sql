-- uses: credited_lines
SELECT *, (rank() OVER (team_week ORDER BY sold DESC))::INT AS rank,
       if(sum(sold) OVER team_week > 0, sold / sum(sold) OVER team_week, NULL) AS team_share
FROM (
    SELECT week_start, leader, matched_name, count(*) AS lines, coalesce(sum(cartons), 0) AS sold
    FROM credited_lines
    GROUP BY ALL
)
WINDOW team_week AS (PARTITION BY week_start, leader)
