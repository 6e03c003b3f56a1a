-- uses: sold_by_leader listed_skus
WITH unlisted AS (
    SELECT week_start, sku, count(DISTINCT leader) AS teams, sum(lines)::BIGINT AS lines, sum(sold) AS sold
    FROM sold_by_leader
    ANTI JOIN listed_skus USING (week_start, sku)
    GROUP BY ALL
)
SELECT u.week_start, u.sku,
       CASE
           WHEN l.sku IS NOT NULL THEN 'mistyped'
           WHEN u.sku NOT LIKE 'B%' AND u.sku NOT LIKE 'C%' THEN 'other_prefix'
           WHEN (u.week_start, u.sku) IN (SELECT week_start, sku FROM allocations) THEN 'wednesday_only_line'
           ELSE 'not_on_forms'
       END AS reason,
       l.sku AS likely_sku, teams, lines, sold
FROM unlisted AS u
LEFT JOIN listed_skus AS l ON l.week_start = u.week_start AND l.sku = upper(trim(u.sku, ' '))
