-- uses: match_text
SELECT sales_person, count(*) AS matches, lines,
       first(matched_name ORDER BY ord) AS first_name, first(team ORDER BY ord) AS first_team,
       first(matched_name ORDER BY length(matched_name) DESC, ord) AS longest_name,
       first(team ORDER BY length(matched_name) DESC, ord) AS longest_team,
       first_team IS DISTINCT FROM longest_team AS team_differs
FROM match_text
GROUP BY sales_person, lines
HAVING matches >= 2
