SELECT sales, min(ord) AS ord, arg_max_null(team, ord) AS team, count(*) AS listings
FROM roster
WHERE sales IS NOT NULL
GROUP BY sales
