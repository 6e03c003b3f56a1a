-- uses: read_order_lines
SELECT week_start, from_team, team AS to_team,
       count(DISTINCT matched_name) AS names, count(*) AS lines, coalesce(sum(cartons), 0) AS cartons
FROM read_order_lines
JOIN (SELECT sales, lower(first(team ORDER BY ord)) AS from_team FROM roster GROUP BY ALL) ON sales = matched_name
WHERE from_team IS DISTINCT FROM team
GROUP BY ALL
