-- uses: dedupe_roster
SELECT sales_person, lines, sales AS matched_name, ord, lower(team) AS team
FROM (SELECT sales_person, count(*) AS lines FROM sales_orders GROUP BY ALL)
JOIN dedupe_roster ON contains(sales_person, sales)
